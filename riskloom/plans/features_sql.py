"""DuckDB reference queries that define the expected output of the feature jobs in tests."""

from riskloom.schema import APPLICATION_SCHEMA, get_string_columns

STRING_COLUMNS = get_string_columns(APPLICATION_SCHEMA)

APPLICATIONS_SQL = """
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME SELECT 'test' AS split, * FROM application_test
"""


def ratio_sql(numerator: str, denominator: str) -> str:
    return f"({numerator} / nullif({denominator} + 1, 0))"


def count_where_sql(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


OVERDUE = "status IN ('1', '2', '3', '4', '5')"
LATE = "days_entry_payment > days_instalment"
_CLEANED_DAYS_EMPLOYED = "nullif(days_employed, 365243)"
_EXTERNAL_SCORES_ARRAY = "[ext_source_1, ext_source_2, ext_source_3]"
_FORM_FEATURES = {
    "days_employed_anom": "coalesce(days_employed = 365243, false)::INT",
    "credit_income_ratio": ratio_sql("amt_credit", "amt_income_total"),
    "annuity_income_ratio": ratio_sql("amt_annuity", "amt_income_total"),
    "credit_annuity_ratio": ratio_sql("amt_credit", "amt_annuity"),
    "goods_credit_ratio": ratio_sql("amt_goods_price", "amt_credit"),
    "age_years": "-days_birth / 365",
    "employment_years": f"-{_CLEANED_DAYS_EMPLOYED} / 365",
    "days_employed_ratio": ratio_sql(_CLEANED_DAYS_EMPLOYED, "days_birth"),
    "income_per_person": ratio_sql("amt_income_total", "cnt_fam_members"),
    "ext_source_mean": f"list_avg({_EXTERNAL_SCORES_ARRAY})",
    "ext_source_std": f"list_stddev_samp({_EXTERNAL_SCORES_ARRAY})",
    "ext_source_min": f"list_min({_EXTERNAL_SCORES_ARRAY})",
    "ext_source_prod": "ext_source_1 * ext_source_2 * ext_source_3",
    "ext_source_1_2": "ext_source_1 * ext_source_2",
    "ext_source_1_3": "ext_source_1 * ext_source_3",
    "ext_source_2_3": "ext_source_2 * ext_source_3",
    "document_count": " + ".join(
        f"coalesce(flag_document_{i}, 0)" for i in range(2, 22)
    ),
    "days_id_publish_reg_diff": "days_id_publish - days_registration",
}


def with_form_features_sql(applications_sql: str) -> str:
    feature_exprs = ", ".join(
        f"{expr} AS {name}" for name, expr in _FORM_FEATURES.items()
    )
    return f"SELECT * REPLACE ({_CLEANED_DAYS_EMPLOYED} AS days_employed), {feature_exprs} FROM ({applications_sql})"


APPLICATION_FEATURES_SQL = f"""
    SELECT split, sk_id_curr, target, days_employed, {", ".join(_FORM_FEATURES)}
    FROM ({with_form_features_sql(APPLICATIONS_SQL)})
"""

PAYMENT_ROW_FEATURES_SQL = f"""
    SELECT *, amt_instalment - amt_payment AS payment_diff,
        CASE WHEN days_entry_payment < days_instalment THEN 0
            ELSE days_entry_payment - days_instalment END AS days_past_due,
        coalesce({LATE}, false)::INT AS late_payment,
        {ratio_sql("amt_payment", "amt_instalment")} AS payment_ratio
    FROM installments_payments
"""

BUREAU_BALANCE_FEATURES_SQL = f"""
    SELECT sk_id_bureau,
        avg(months_balance) AS bb_months_balance_mean,
        min(months_balance) AS bb_months_balance_min,
        count(months_balance) AS bb_months_balance_count,
        {count_where_sql(OVERDUE)} AS bb_status_dpd_sum,
        bb_status_dpd_sum / count(*) AS bb_status_dpd_mean
    FROM bureau_balance GROUP BY sk_id_bureau
"""

BUREAU_CREDIT_HISTORY_SQL = f"""
    SELECT * FROM bureau LEFT JOIN ({BUREAU_BALANCE_FEATURES_SQL}) USING (sk_id_bureau)
"""

BUREAU_FEATURES_SQL = f"""
    SELECT sk_id_curr,
        count(*) AS bureau_loan_count,
        coalesce(sum(amt_credit_sum), 0) AS bureau_amt_credit_sum,
        avg(amt_credit_sum) AS bureau_amt_credit_mean,
        max(amt_credit_sum) AS bureau_amt_credit_max,
        coalesce(sum(amt_credit_sum_debt), 0) AS bureau_amt_credit_debt_sum,
        avg(amt_credit_sum_debt) AS bureau_amt_credit_debt_mean,
        avg(days_credit) AS bureau_days_credit_mean,
        min(days_credit) AS bureau_days_credit_min,
        max(days_credit) AS bureau_days_credit_max,
        avg(days_credit_update) AS bureau_days_credit_update_mean,
        coalesce(sum(cnt_credit_prolong), 0)::BIGINT AS bureau_cnt_credit_prolong_sum,
        avg(amt_annuity) AS bureau_amt_annuity_mean,
        {count_where_sql("credit_active = 'Active'")} AS bureau_active_count,
        {count_where_sql("credit_active = 'Closed'")} AS bureau_closed_count,
        avg(bb_status_dpd_mean) AS bureau_bb_dpd_mean,
        coalesce(sum(bb_status_dpd_sum), 0)::BIGINT AS bureau_bb_dpd_sum,
        {ratio_sql("bureau_active_count", "bureau_loan_count")} AS bureau_active_ratio,
        {ratio_sql("bureau_amt_credit_debt_sum", "bureau_amt_credit_sum")} AS bureau_debt_credit_ratio
    FROM ({BUREAU_CREDIT_HISTORY_SQL}) GROUP BY sk_id_curr
"""

PREVIOUS_APPLICATION_FEATURES_SQL = f"""
    SELECT sk_id_curr,
        count(*) AS prev_app_count,
        avg(amt_credit) AS prev_amt_credit_mean,
        coalesce(sum(amt_credit), 0) AS prev_amt_credit_sum,
        max(amt_credit) AS prev_amt_credit_max,
        avg(amt_annuity) AS prev_amt_annuity_mean,
        avg(amt_goods_price) AS prev_amt_goods_price_mean,
        avg(nullif(days_decision, 365243)) AS prev_days_decision_mean,
        min(nullif(days_decision, 365243)) AS prev_days_decision_min,
        avg({ratio_sql("amt_application", "amt_credit")}) AS prev_app_credit_ratio_mean,
        avg({ratio_sql("amt_credit", "amt_goods_price")}) AS prev_credit_goods_ratio_mean,
        {count_where_sql("name_contract_status = 'Approved'")} AS prev_approved_count,
        {count_where_sql("name_contract_status = 'Refused'")} AS prev_refused_count,
        {count_where_sql("name_contract_status = 'Canceled'")} AS prev_canceled_count,
        {count_where_sql("name_contract_type = 'Consumer loans'")} AS prev_consumer_count,
        {count_where_sql("name_contract_type = 'Cash loans'")} AS prev_cash_count,
        avg(cnt_payment) AS prev_cnt_payment_mean,
        avg(days_first_due) AS prev_days_first_due_mean,
        {ratio_sql("prev_refused_count", "prev_app_count")} AS prev_refused_ratio,
        {ratio_sql("prev_approved_count", "prev_app_count")} AS prev_approved_ratio
    FROM previous_application GROUP BY sk_id_curr
"""

POS_CASH_FEATURES_SQL = f"""
    SELECT sk_id_curr,
        avg(months_balance) AS pos_months_balance_mean,
        min(months_balance) AS pos_months_balance_min,
        count(*) AS pos_months_balance_size,
        avg(sk_dpd) AS pos_sk_dpd_mean, max(sk_dpd) AS pos_sk_dpd_max,
        avg(sk_dpd_def) AS pos_sk_dpd_def_mean, max(sk_dpd_def) AS pos_sk_dpd_def_max,
        {count_where_sql("name_contract_status = 'Active'")} AS pos_active_count,
        {count_where_sql("name_contract_status = 'Completed'")} AS pos_completed_count
    FROM pos_cash_balance WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

CREDIT_CARD_FEATURES_SQL = f"""
    SELECT sk_id_curr,
        count(months_balance) AS cc_months_balance_count,
        avg(amt_balance) AS cc_amt_balance_mean, max(amt_balance) AS cc_amt_balance_max,
        avg(amt_credit_limit_actual) AS cc_amt_credit_limit_mean,
        avg(amt_drawings_current) AS cc_amt_drawings_mean,
        avg(amt_payment_current) AS cc_amt_payment_mean,
        avg(sk_dpd) AS cc_sk_dpd_mean, max(sk_dpd) AS cc_sk_dpd_max,
        avg({ratio_sql("amt_balance", "amt_credit_limit_actual")}) AS cc_balance_limit_ratio_mean,
        avg({ratio_sql("amt_drawings_current", "amt_credit_limit_actual")}) AS cc_drawing_ratio_mean,
        avg(cnt_drawings_current) AS cc_cnt_drawings_mean
    FROM credit_card_balance WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

INSTALLMENT_FEATURES_SQL = f"""
    SELECT sk_id_curr,
        count(*) AS inst_count,
        avg(amt_instalment) AS inst_amt_instalment_mean,
        coalesce(sum(amt_instalment), 0) AS inst_amt_instalment_sum,
        avg(amt_payment) AS inst_amt_payment_mean,
        coalesce(sum(amt_payment), 0) AS inst_amt_payment_sum,
        avg(payment_diff) AS inst_payment_diff_mean,
        max(payment_diff) AS inst_payment_diff_max,
        coalesce(sum(payment_diff), 0) AS inst_payment_diff_sum,
        avg(days_past_due) AS inst_days_past_due_mean,
        max(days_past_due) AS inst_days_past_due_max,
        avg(late_payment) AS inst_late_payment_mean,
        sum(late_payment)::BIGINT AS inst_late_payment_sum,
        avg(payment_ratio) AS inst_payment_ratio_mean
    FROM ({PAYMENT_ROW_FEATURES_SQL}) WHERE sk_id_curr IS NOT NULL GROUP BY sk_id_curr
"""

INCREMENTAL_POS_FEATURES_SQL = f"""
    SELECT * FROM ({POS_CASH_FEATURES_SQL}) JOIN (
        SELECT sk_id_curr, max(
            CASE WHEN months_balance > -2 THEN 3 WHEN months_balance = -2 THEN 2 ELSE 1 END
        ) AS last_load
        FROM pos_cash_balance GROUP BY sk_id_curr
    ) USING (sk_id_curr)
"""

PREVIOUS_LOAN_HISTORY_SQL = f"""
    SELECT * FROM (SELECT sk_id_prev, sk_id_curr, name_contract_status FROM previous_application)
    LEFT JOIN (
        SELECT sk_id_prev, count(*) AS pos_rows, max(sk_dpd) AS pos_dpd_max
        FROM pos_cash_balance GROUP BY sk_id_prev
    ) USING (sk_id_prev)
    LEFT JOIN (
        SELECT sk_id_prev, count(*) AS card_rows, max(sk_dpd) AS card_dpd_max
        FROM credit_card_balance GROUP BY sk_id_prev
    ) USING (sk_id_prev)
    LEFT JOIN (
        SELECT sk_id_prev, count(*) AS payment_rows, {count_where_sql(LATE)} AS late_payments,
            coalesce(sum(amt_payment), 0) AS amt_payment_sum
        FROM installments_payments GROUP BY sk_id_prev
    ) USING (sk_id_prev)
"""


def with_all_features_sql(applications_sql: str) -> str:
    """Build SQL that adds form and history features to applications, leaving string columns unencoded."""
    return f"""
        SELECT * FROM ({with_form_features_sql(applications_sql)})
        LEFT JOIN ({BUREAU_FEATURES_SQL}) USING (sk_id_curr)
        LEFT JOIN ({PREVIOUS_APPLICATION_FEATURES_SQL}) USING (sk_id_curr)
        LEFT JOIN ({POS_CASH_FEATURES_SQL}) USING (sk_id_curr)
        LEFT JOIN ({CREDIT_CARD_FEATURES_SQL}) USING (sk_id_curr)
        LEFT JOIN ({INSTALLMENT_FEATURES_SQL}) USING (sk_id_curr)
    """


def _label_encode_sql(table: str, dictionary_table: str) -> str:
    """Build SQL that label-encodes the string columns of ``table``.

    Each code is the value's zero-based index among the sorted distinct values in
    ``dictionary_table``. Null and unseen values are encoded as -1.
    """
    code_exprs = ", ".join(f"""coalesce(list_position(
            (SELECT list_sort(list_distinct(list({name}))) FROM {dictionary_table}), {name}
        ) - 1, -1) AS {name}""" for name in STRING_COLUMNS)
    return f"SELECT * REPLACE ({code_exprs}) FROM {table}"


def _feature_matrix_sql(test_dictionary_table: str) -> str:
    return with_all_features_sql(f"""
        SELECT 'train' AS split, * FROM ({_label_encode_sql("application_train", "application_train")})
        UNION ALL BY NAME
        SELECT 'test' AS split, * FROM ({_label_encode_sql("application_test", test_dictionary_table)})
    """)


NAMED_MATRIX_SQL = _feature_matrix_sql("application_test")
SHARED_CODE_MATRIX_SQL = _feature_matrix_sql("application_train")

FEATURE_ARRAYS_SQL = f"""
    SELECT split, sk_id_curr, target,
        list_value(*COLUMNS(* EXCLUDE (split, sk_id_curr, target)))::DOUBLE[] AS features
    FROM ({NAMED_MATRIX_SQL})
"""

ENCODED_TRAIN_SQL = f"""
    SELECT sk_id_curr, {", ".join(STRING_COLUMNS)} FROM ({_label_encode_sql("application_train", "application_train")})
"""

ENCODED_TEST_SQL = f"""
    SELECT sk_id_curr, {", ".join(STRING_COLUMNS)} FROM ({_label_encode_sql("application_test", "application_train")})
"""

CATEGORY_DICTIONARY_SQL = f"""
    WITH counts AS (
        SELECT column_name, category,
            {count_where_sql("split = 'train'")} AS train_rows, {count_where_sql("split = 'test'")} AS test_rows
        FROM ({APPLICATIONS_SQL}) UNPIVOT (category FOR column_name IN ({", ".join(STRING_COLUMNS)}))
        GROUP BY ALL
    ), codes AS (
        SELECT *,
            CASE WHEN train_rows > 0 THEN sum(sign(train_rows)) OVER so_far - 1 END::INT AS train_code,
            CASE WHEN test_rows > 0 THEN sum(sign(test_rows)) OVER so_far - 1 END::INT AS test_code
        FROM counts WINDOW so_far AS (PARTITION BY column_name ORDER BY category)
    )
    SELECT *, coalesce(train_code = test_code, false) AS codes_agree FROM codes
"""


def _dpd_trend_join_sql(prefix: str, monthly_sql: str) -> str:
    return f"""LEFT JOIN (
        SELECT sk_id_curr,
            avg(value) FILTER (months_balance >= -12) AS {prefix}_dpd_recent,
            avg(value) FILTER (months_balance < -12) AS {prefix}_dpd_older,
            {prefix}_dpd_recent - {prefix}_dpd_older AS {prefix}_dpd_change,
            if(count(DISTINCT months_balance) > 1, regr_slope(value, months_balance), NULL) AS {prefix}_dpd_slope
        FROM ({monthly_sql}) WHERE value IS NOT NULL GROUP BY sk_id_curr
    ) USING (sk_id_curr)"""


_BUREAU_MONTHS = """SELECT *, coalesce(status IN ('1', '2', '3', '4', '5'), false)::INT AS value
    FROM bureau_balance JOIN bureau USING (sk_id_bureau)"""

DPD_TRENDS_SQL = f"""
    FROM (SELECT split, sk_id_curr FROM ({APPLICATIONS_SQL}))
    {_dpd_trend_join_sql("bb", _BUREAU_MONTHS)}
    {_dpd_trend_join_sql("pos", "SELECT *, sk_dpd AS value FROM pos_cash_balance")}
    {_dpd_trend_join_sql("cc", "SELECT *, sk_dpd AS value FROM credit_card_balance")}
"""

_TARGET_RATES = ", ".join(
    f"""(SELECT (count(*) FILTER (other.{name} IS NOT DISTINCT FROM own.{name} AND other.target = 1)
            + 20 * avg(other.target)) / (count(*) FILTER (other.{name} IS NOT DISTINCT FROM own.{name}) + 20)
        FROM folded AS other WHERE other.fold <> coalesce(own.fold, 0)) AS {name}"""
    for name in STRING_COLUMNS
)

TARGET_ENCODING_SQL = f"""
    WITH folded AS MATERIALIZED (
        SELECT *, if(split = 'train', 1 + (sk_id_curr % 5 + 5) % 5, NULL)::INT AS fold FROM ({APPLICATIONS_SQL})
    )
    SELECT split, sk_id_curr, fold, {_TARGET_RATES} FROM folded AS own
"""
