"""DuckDB reference queries for the individual transformations, used as expected results in tests."""

from riskloom.plans.evaluation_sql import FORM_SCORES_SQL, auc
from riskloom.plans.exploration_sql import (
    AGE_BAND,
    CLIENT_BEHAVIOUR_METRICS_SQL,
    EXTERNAL_SCORE_COLUMNS,
    unpivot_train_sql,
)
from riskloom.plans.features_sql import (
    APPLICATION_FEATURES_SQL,
    APPLICATIONS_SQL,
    OVERDUE,
    PREVIOUS_APPLICATION_FEATURES_SQL,
    ratio_sql,
)
from riskloom.plans.prediction_sql import PROFILE_COLUMNS


def _form_features_sql(columns: str) -> str:
    return f"SELECT split, sk_id_curr, {columns} FROM ({APPLICATION_FEATURES_SQL})"


PROFILE_COLUMNS_SQL = (
    f"SELECT split, {PROFILE_COLUMNS}, target FROM ({APPLICATIONS_SQL})"
)

ALIGNED_APPLICATIONS_SQL = "SELECT * FROM application_train"

EMPLOYED_DEFAULTERS_SQL = """
    SELECT sk_id_curr, days_employed, ext_source_2 FROM application_train
    WHERE target = 1 AND days_employed IS DISTINCT FROM 365243 AND ext_source_2 IS NOT NULL
"""

HIGH_RISK_APPLICATIONS_SQL = f"""
    SELECT {PROFILE_COLUMNS}, target FROM application_train
    WHERE sk_id_curr IN (SELECT sk_id_curr FROM ({FORM_SCORES_SQL}) WHERE score > 0.5)
"""

CLEANED_EMPLOYMENT_SQL = _form_features_sql("days_employed, days_employed_anom")
BURDEN_RATIOS_SQL = _form_features_sql(
    "credit_income_ratio, annuity_income_ratio, credit_annuity_ratio, goods_credit_ratio"
)
AGE_AND_TENURE_SQL = _form_features_sql("age_years, employment_years")
EXTERNAL_SCORE_SUMMARY_SQL = _form_features_sql(
    "ext_source_mean, ext_source_std, ext_source_min"
)
EXTERNAL_SCORE_PRODUCTS_SQL = _form_features_sql(
    "ext_source_prod, ext_source_1_2, ext_source_1_3, ext_source_2_3"
)
DOCUMENT_COUNTS_SQL = _form_features_sql("document_count")

AGE_BANDS_SQL = f"""
    SELECT split, sk_id_curr, age AS age_years, {AGE_BAND} AS band
    FROM ({_form_features_sql("age_years AS age")})
"""

OVERDUE_MONTHS_SQL = (
    f"SELECT *, coalesce({OVERDUE}, false)::INT AS status_dpd FROM bureau_balance"
)

CLIPPED_CARD_MONTHS_SQL = f"""
    SELECT sk_id_prev, months_balance,
        CASE WHEN used < 0 THEN 0 WHEN used > 2 THEN 2 ELSE used END AS balance_limit_ratio,
        if(sk_dpd > 30, 30, sk_dpd) AS sk_dpd
    FROM (SELECT *, {ratio_sql("amt_balance", "amt_credit_limit_actual")} AS used FROM credit_card_balance)
"""

CARD_SUMMARIES_SQL = """
    SELECT sk_id_prev, count(*) AS months, count(months_balance) AS dated_months,
        min(amt_balance) AS amt_balance_min, avg(amt_balance) AS amt_balance_mean,
        max(amt_balance) AS amt_balance_max, coalesce(sum(amt_drawings_current), 0) AS amt_drawings_sum
    FROM credit_card_balance GROUP BY sk_id_prev
"""

LOANS_WITH_CARD_SUMMARIES_SQL = f"""
    SELECT * FROM (SELECT sk_id_prev, sk_id_curr, name_contract_type FROM previous_application)
    LEFT JOIN ({CARD_SUMMARIES_SQL}) USING (sk_id_prev)
"""

APPLICATION_OUTCOMES_SQL = f"""
    SELECT sk_id_curr, prev_approved_count AS approved, prev_refused_count AS refused,
        prev_canceled_count AS canceled
    FROM ({PREVIOUS_APPLICATION_FEATURES_SQL})
"""

REFUSAL_SHARES_SQL = f"""
    SELECT sk_id_curr, prev_refused_count / prev_app_count AS refused_ratio
    FROM ({PREVIOUS_APPLICATION_FEATURES_SQL})
"""

LABELLED_LATENESS_SQL = (
    f"SELECT sk_id_curr, target, late_ratio FROM ({CLIENT_BEHAVIOUR_METRICS_SQL})"
)

EXTERNAL_SCORE_AUC_SQL = auc(
    unpivot_train_sql(
        f"{EXTERNAL_SCORE_COLUMNS}, list_avg([{EXTERNAL_SCORE_COLUMNS}]) AS ext_source_mean",
        "feature",
    ),
    "-value",
    "feature",
)
