"""DuckDB reference queries that define the expected output of the prediction jobs in tests."""

from riskloom.plans.evaluation_sql import (
    FORM_SCORES_SQL,
    FULL_SCORES_SQL,
    RISK_LABEL,
    TEST,
    auc_by_fold_sql,
    exemplars_sql,
    mean_scores_sql,
    scores_sql,
)
from riskloom.plans.explanation_sql import BACKGROUND, shapley_sql, waterfall_sql
from riskloom.plans.features_sql import APPLICATIONS_SQL, with_all_features_sql

PROFILE_COLUMNS = """sk_id_curr, amt_income_total, amt_credit, amt_annuity, amt_goods_price,
    days_birth, days_employed, code_gender, name_contract_type, name_income_type,
    name_education_type, name_family_status, cnt_children, cnt_fam_members, ext_source_1,
    ext_source_2, ext_source_3, amt_req_credit_bureau_year, region_rating_client"""

_BEST_FOLD = "(SELECT best_fold FROM best)"


def saved_run_ctes_sql(oof_scores_sql: str) -> str:
    return f"""
        oof AS MATERIALIZED ({oof_scores_sql}),
        aucs AS MATERIALIZED ({auc_by_fold_sql("FROM oof")}),
        best AS MATERIALIZED (
            SELECT fold AS best_fold
            FROM (SELECT unnest([1, 2, 3, 4, 5]) AS fold) LEFT JOIN aucs USING (fold)
            ORDER BY auc DESC NULLS LAST, fold LIMIT 1
        )
    """


PREDICTION_RUN_SQL = f"""
    WITH {saved_run_ctes_sql(FULL_SCORES_SQL)}
    SELECT sk_id_curr, score AS target, fold AS best_fold,
        (SELECT auc FROM aucs WHERE fold = 0) AS oof_auc
    FROM ({scores_sql(with_all_features_sql(TEST), "full", f"fold = {_BEST_FOLD}")})
"""

EXEMPLAR_REPORTS_SQL = f"""
    WITH {saved_run_ctes_sql(FULL_SCORES_SQL)},
    chosen AS MATERIALIZED ({exemplars_sql("FROM oof")}),
    chosen_rows AS MATERIALIZED (
        {with_all_features_sql(f"FROM ({APPLICATIONS_SQL}) SEMI JOIN chosen USING (sk_id_curr)")}
    )
    SELECT client_role, step_no, sk_id_curr, score, {RISK_LABEL} AS risk_label, model_margin,
        base_value, feature, shapley
    FROM (
        SELECT client_role, sk_id_curr, coalesce(oof_score, score) AS score, margin AS model_margin
        FROM chosen JOIN ({scores_sql("FROM chosen_rows", "full", f"fold = {_BEST_FOLD}")}) USING (sk_id_curr)
    ) JOIN (
        {waterfall_sql(shapley_sql("FROM chosen_rows", with_all_features_sql(BACKGROUND), "full", _BEST_FOLD))}
    ) USING (sk_id_curr)
"""

RUN_DATA_SQL = f"""
    SELECT split, {PROFILE_COLUMNS}, target, oof_score FROM ({APPLICATIONS_SQL})
    LEFT JOIN (SELECT sk_id_curr, score AS oof_score FROM ({FORM_SCORES_SQL})) USING (sk_id_curr)
"""

BEST_FORM_MODEL_SCORES_SQL = f"""
    WITH {saved_run_ctes_sql(FORM_SCORES_SQL)}
    SELECT sk_id_curr, fold, score FROM ({scores_sql(TEST, "form", f"fold = {_BEST_FOLD}")})
"""

TEST_PROBABILITIES_SQL = (
    f"SELECT sk_id_curr, margin, score FROM ({scores_sql(TEST, 'form', 'fold = 1')})"
)

TEST_CLASSES_SQL = f"""
    SELECT sk_id_curr, score, (score >= 0.5)::INT AS predicted, {RISK_LABEL} AS risk_label
    FROM ({TEST_PROBABILITIES_SQL})
"""

SINGLE_MODEL_SUBMISSION_SQL = (
    f"SELECT sk_id_curr, score AS target FROM ({TEST_PROBABILITIES_SQL})"
)

FOLD_AVERAGE_SQL = mean_scores_sql(with_all_features_sql(TEST), "full")

FOLD_AVERAGE_SUBMISSION_SQL = (
    f"SELECT sk_id_curr, score AS target FROM ({mean_scores_sql(TEST, 'form')})"
)
