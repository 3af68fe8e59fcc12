"""DuckDB reference queries that the tests use to validate the exploration reports."""

from riskloom.plans.features_sql import (
    APPLICATION_FEATURES_SQL,
    BUREAU_BALANCE_FEATURES_SQL,
    LATE,
    STRING_COLUMNS,
    ratio_sql,
    count_where_sql,
)
from riskloom.schema import SOURCE_TABLES

CATEGORICAL_COLUMNS = """code_gender, name_contract_type, name_income_type, name_education_type,
    name_family_status, occupation_type"""
EXTERNAL_SCORE_COLUMNS = "ext_source_1, ext_source_2, ext_source_3"
_AMOUNT_COLUMNS = "amt_income_total, amt_credit, amt_annuity, amt_goods_price"
_KEY_NUMERIC_COLUMNS = f"""amt_income_total, amt_credit, amt_annuity, days_birth, days_employed, {EXTERNAL_SCORE_COLUMNS},
    region_rating_client, cnt_children"""
_KEY_DERIVED_COLUMNS = """credit_income_ratio, annuity_income_ratio, credit_annuity_ratio, age_years,
    employment_years, income_per_person, ext_source_mean"""
_OVERALL_RATE = "(SELECT avg(target) FROM application_train) AS overall_rate"


def unpivot_sql(
    query: str,
    id_columns: str,
    name_column: str = "column_name",
    value_type: str = "DOUBLE",
) -> str:
    """Build SQL that unpivots every column except ``id_columns`` into ``value``, including nulls."""
    return f"""
        SELECT * FROM (SELECT {id_columns}, TRY_CAST(COLUMNS(* EXCLUDE ({id_columns})) AS {value_type}) FROM ({query}))
        UNPIVOT INCLUDE NULLS (value FOR {name_column} IN (COLUMNS(* EXCLUDE ({id_columns}))))
    """


def unpivot_train_sql(columns: str, name_column: str = "column_name") -> str:
    return unpivot_sql(
        f"SELECT sk_id_curr, target, {columns} FROM application_train",
        "sk_id_curr, target",
        name_column,
    )


def pearson_sql(x: str, y: str) -> str:
    non_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"""count(*) {non_null_filter} AS pair_count,
        CASE WHEN min({x}) {non_null_filter} < max({x}) {non_null_filter} AND min({y}) {non_null_filter} < max({y}) {non_null_filter}
            THEN corr({x}, {y}) END AS correlation"""


def histogram_sql(query: str, group_columns: str) -> str:
    """Build SQL for a ``bins``-bin histogram per group, counting each ``value`` in every bin that contains it."""
    return f"""
        WITH points AS (SELECT * FROM ({query}) WHERE value IS NOT NULL),
        ranges AS (
            SELECT {group_columns}, any_value(bins) AS total,
                CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END::DOUBLE AS padding,
                min(value) - padding AS low, max(value) + padding AS high, (high - low) / total AS width
            FROM points GROUP BY {group_columns}
        ), grid AS (
            SELECT *, low + bin_no * width AS bin_low, low + (bin_no + 1) * width AS bin_high
            FROM (SELECT *, unnest(range(total))::INT AS bin_no FROM ranges)
        )
        SELECT {group_columns}, bin_no, bin_low, bin_high,
            {count_where_sql("value >= bin_low AND (value < bin_high OR bin_no = total - 1)")} AS bin_count,
            bin_count / (count(*) * width) AS density, high
        FROM grid JOIN points USING ({group_columns}) GROUP BY {group_columns}, bin_no, bin_low, bin_high, width, high
    """


def _default_rates_sql(query: str, labels: str, segment_column: str = "band") -> str:
    return f"""
        SELECT {segment_column}, count(target) AS clients, {count_where_sql("target = 1")} AS defaults,
            avg(target) AS default_rate, {_OVERALL_RATE}
        FROM (SELECT unnest([{labels}]) AS {segment_column}) LEFT JOIN ({query}) USING ({segment_column})
        GROUP BY {segment_column}
    """


TABLE_SHAPES_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
        (SELECT count(*) FROM (DESCRIBE {table}))::INT AS column_count FROM {table}"""
    for table in SOURCE_TABLES
)

PREVIEW_ROWS_SQL = "SELECT * FROM application_train ORDER BY sk_id_curr LIMIT 3"

CLASS_BALANCE_SQL = f"""
    SELECT target, count(*) AS clients, 100 * clients / sum(count(*)) OVER () AS class_percent,
        (SELECT {count_where_sql("target = 0")} / nullif({count_where_sql("target = 1")}, 0)
            FROM application_train) AS imbalance_ratio
    FROM application_train GROUP BY target
"""

MISSING_SUMMARY_SQL = f"""
    SELECT *, missing_percent > 50 AS high_missing,
        (row_number() OVER (ORDER BY missing_count DESC, column_name))::INT AS rank_no
    FROM (
        SELECT column_name, count(*) - count(value) AS missing_count,
            round_even(missing_count / count(*) * 100 * 100, 0) / 100 AS missing_percent
        FROM ({unpivot_sql("FROM application_train", "sk_id_curr", value_type="VARCHAR")}) GROUP BY column_name
    ) WHERE missing_count > 0
"""

HIGH_MISSING_COLUMNS_SQL = f"""
    SELECT column_name, missing_percent, count(*) OVER () AS high_missing_columns
    FROM ({MISSING_SUMMARY_SQL}) WHERE missing_percent > 50
"""

EMPTIEST_COLUMNS_SQL = f"""
    SELECT column_name, missing_count, missing_percent FROM ({MISSING_SUMMARY_SQL}) WHERE rank_no <= 20
"""

SENTINEL_RATE_SQL = f"""
    SELECT count(*) AS row_count, {count_where_sql("days_employed = 365243")} AS sentinel_count,
        100 * sentinel_count / nullif(row_count, 0) AS sentinel_percent
    FROM application_train
"""

_BIN_COLUMNS = "bin_no, bin_low, bin_high, bin_count"
_TENURES = """SELECT 1 AS series, 50 AS bins, days_employed / -365 AS value
    FROM application_train WHERE days_employed <> 365243"""

EMPLOYMENT_HISTOGRAM_SQL = (
    f"SELECT {_BIN_COLUMNS} FROM ({histogram_sql(_TENURES, 'series')})"
)

AMOUNT_HISTOGRAMS_SQL = f"""
    SELECT column_name, {_BIN_COLUMNS}
    FROM ({histogram_sql(f"SELECT *, 50 AS bins FROM ({unpivot_train_sql(_AMOUNT_COLUMNS)})", "column_name")})
"""

_CLASS_VALUES = f"""
    SELECT *, 50 AS bins FROM ({unpivot_train_sql(f"{_AMOUNT_COLUMNS}, days_birth, days_employed, {EXTERNAL_SCORE_COLUMNS}")})
    UNION ALL SELECT *, 40 FROM ({unpivot_train_sql(EXTERNAL_SCORE_COLUMNS)})
"""

DENSITY_BY_CLASS_SQL = f"""
    SELECT * EXCLUDE (high) FROM ({histogram_sql(_CLASS_VALUES, "column_name, bins, target")})
"""

_HISTORY_VALUES = " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure, {bins} AS bins,
        least(greatest(({value})::DOUBLE, {low}), {high}) AS value
    FROM {table} WHERE {value} IS NOT NULL"""
    for measure, table, value, low, high, bins in (
        (
            "bureau_loans",
            "(SELECT count(*) AS n FROM bureau GROUP BY sk_id_curr)",
            "n",
            "NULL",
            20,
            20,
        ),
        ("pos_dpd", "pos_cash_balance", "sk_dpd", "NULL", 50, 30),
        ("card_dpd", "credit_card_balance", "sk_dpd", "NULL", 30, 30),
        (
            "card_balance_limit_ratio",
            "credit_card_balance",
            ratio_sql("amt_balance", "amt_credit_limit_actual"),
            0,
            2,
            50,
        ),
        (
            "payment_diff",
            "installments_payments",
            "amt_instalment - amt_payment",
            -10000,
            10000,
            50,
        ),
        (
            "days_past_due",
            "installments_payments",
            "days_entry_payment - days_instalment",
            0,
            30,
            30,
        ),
    )
)

HISTORY_HISTOGRAMS_SQL = (
    f"SELECT measure, {_BIN_COLUMNS} FROM ({histogram_sql(_HISTORY_VALUES, 'measure')})"
)


def _value_counts_sql(table: str, columns: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, column_name, category, count(*) AS row_count,
            (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category))::INT
                AS rank_no
        FROM {table} UNPIVOT (category FOR column_name IN ({columns})) GROUP BY column_name, category
    """


APPLICATION_VALUE_COUNTS_SQL = f"""
    SELECT * EXCLUDE (table_name) FROM ({_value_counts_sql("application_train", ", ".join(STRING_COLUMNS))})
"""

STATUS_VALUE_COUNTS_SQL = f"""
    {_value_counts_sql("bureau", "credit_active")}
    UNION ALL {_value_counts_sql("bureau_balance", "status")}
    UNION ALL {_value_counts_sql("previous_application", "name_contract_status, name_contract_type")}
    UNION ALL FROM ({_value_counts_sql("pos_cash_balance", "name_contract_status")}) WHERE rank_no <= 5
"""

DEFAULT_RATE_BY_CATEGORY_SQL = f"""
    SELECT *,
        (row_number() OVER (PARTITION BY column_name ORDER BY default_rate DESC, category))::INT
            AS rank_no,
        {_OVERALL_RATE}
    FROM (
        SELECT column_name, category, count(*) AS clients, {count_where_sql("target = 1")} AS defaults,
            defaults / clients AS default_rate
        FROM application_train UNPIVOT (category FOR column_name IN ({CATEGORICAL_COLUMNS}))
        GROUP BY column_name, category
    )
"""

AGE_BAND = """CASE WHEN age <= 18 THEN NULL WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '25-35'
    WHEN age <= 45 THEN '35-45' WHEN age <= 55 THEN '45-55' WHEN age <= 65 THEN '55-65'
    WHEN age <= 100 THEN '65+' END"""

DEFAULT_RATE_BY_AGE_SQL = _default_rates_sql(
    f"SELECT target, -days_birth / 365 AS age, {AGE_BAND} AS band FROM application_train",
    "'18-25', '25-35', '35-45', '45-55', '55-65', '65+'",
)

CLIENT_BEHAVIOUR_METRICS_SQL = "SELECT * FROM (SELECT sk_id_curr, target FROM application_train)" + "".join(
    f" LEFT JOIN (SELECT sk_id_curr, {measure} FROM {table} GROUP BY sk_id_curr) USING (sk_id_curr)"
    for table, measure in {
        "bureau": "count(*) AS bureau_count",
        "previous_application": count_where_sql("name_contract_status = 'Refused'")
        + " / count(*) AS refused_ratio",
        "pos_cash_balance": "avg(sk_dpd) AS pos_dpd_mean",
        "credit_card_balance": "avg(sk_dpd) AS cc_dpd_mean",
        "installments_payments": f"{count_where_sql(LATE)} / count(*) AS late_ratio",
    }.items()
)

DEFAULT_RATE_BY_BUREAU_COUNT_SQL = _default_rates_sql(
    f"""SELECT target, CASE WHEN bureau_count IS NULL THEN '0' WHEN bureau_count <= 2 THEN '1-2'
        WHEN bureau_count <= 5 THEN '3-5' WHEN bureau_count <= 10 THEN '6-10'
        WHEN bureau_count <= 100 THEN '10+' END AS band
    FROM ({CLIENT_BEHAVIOUR_METRICS_SQL})""",
    "'0', '1-2', '3-5', '6-10', '10+'",
)

DEFAULT_RATE_BY_REFUSAL_RATIO_SQL = _default_rates_sql(
    f"""SELECT target, CASE WHEN refused_ratio > 0.75 THEN '75-100%'
        WHEN refused_ratio > 0.5 THEN '50-75%' WHEN refused_ratio > 0.25 THEN '25-50%'
        WHEN refused_ratio > 0 THEN '1-25%' ELSE '0%' END AS band
    FROM ({CLIENT_BEHAVIOUR_METRICS_SQL})""",
    "'0%', '1-25%', '25-50%', '50-75%', '75-100%'",
)

DEFAULT_RATE_BY_LATENESS_TREND_SQL = _default_rates_sql(
    f"""SELECT target, CASE WHEN coalesce(recent * older, 0) = 0 THEN 'unknown'
        WHEN recent_late * older > older_late * recent THEN 'worse'
        WHEN recent_late * older < older_late * recent THEN 'better' ELSE 'same' END AS trend
    FROM application_train LEFT JOIN (
        SELECT sk_id_curr,
            {count_where_sql("days_instalment >= -365")} AS recent,
            {count_where_sql(f"days_instalment >= -365 AND {LATE}")} AS recent_late,
            {count_where_sql("days_instalment < -365")} AS older,
            {count_where_sql(f"days_instalment < -365 AND {LATE}")} AS older_late
        FROM installments_payments GROUP BY sk_id_curr
    ) USING (sk_id_curr)""",
    "'worse', 'same', 'better', 'unknown'",
    "trend",
)

_MATRIX_COLUMNS = [
    "target",
    *(name.strip() for name in _KEY_NUMERIC_COLUMNS.split(",")),
]

CORRELATION_MATRIX_SQL = " UNION ALL ".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, {pearson_sql(a, b)} FROM application_train"
    for index, a in enumerate(_MATRIX_COLUMNS)
    for b in _MATRIX_COLUMNS[:index]
)


def _form_feature_correlations_sql(columns: str) -> str:
    query = f"SELECT {columns} FROM ({APPLICATION_FEATURES_SQL}) WHERE split = 'train'"
    return f"""SELECT feature, {pearson_sql("value", "target")}
        FROM ({unpivot_sql(query, "target", "feature")}) GROUP BY feature"""


DERIVED_FEATURE_CORRELATION_SQL = _form_feature_correlations_sql(
    "* EXCLUDE (split, sk_id_curr, days_employed)"
)

TARGET_CORRELATION_SQL = f"""
    SELECT feature, feature_kind, pair_count, correlation, (row_number() OVER (
        PARTITION BY feature_kind ORDER BY round(correlation, 9) NULLS LAST, feature
    ))::INT AS rank_no
    FROM (
        SELECT 'raw' AS feature_kind, feature, {pearson_sql("value", "target")}
        FROM ({unpivot_train_sql(_KEY_NUMERIC_COLUMNS, "feature")}) GROUP BY feature
        UNION ALL SELECT 'derived', * FROM ({_form_feature_correlations_sql(f"target, {_KEY_DERIVED_COLUMNS}")})
    )
"""

BEHAVIOUR_CORRELATION_SQL = f"""
    SELECT metric, {pearson_sql("value", "target")}
    FROM ({unpivot_sql(CLIENT_BEHAVIOUR_METRICS_SQL, "sk_id_curr, target", "metric")})
    WHERE metric IN ('pos_dpd_mean', 'cc_dpd_mean', 'late_ratio') GROUP BY metric
"""

KEY_COVERAGE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, count(DISTINCT sk_id_curr) AS clients,
        100 * clients / nullif((SELECT count(*) FROM application_train), 0) AS percent_of_train
    FROM {table}"""
    for table in ("application_train", "bureau", "previous_application")
)

LOANS_PER_CLIENT_SQL = """
    SELECT count(*) AS clients, avg(loans) AS mean_loans, max(loans) AS max_loans
    FROM (SELECT count(*) AS loans FROM bureau GROUP BY sk_id_curr)
"""

MEAN_DPD_RATE_SQL = f"""
    SELECT count(*) AS credits, avg(bb_status_dpd_mean) AS mean_dpd_rate
    FROM ({BUREAU_BALANCE_FEATURES_SQL})
"""

PAYMENT_TIMELINESS_SQL = f"""
    SELECT count(*) AS payments, {count_where_sql(LATE)} AS late_payments,
        late_payments / nullif(payments, 0) AS late_share, 1 - late_share AS on_time_share
    FROM installments_payments
"""

HEADLINE_FIGURES_SQL = " UNION ALL ".join(
    f"SELECT {metric} AS metric, ({value})::DOUBLE AS metric_value FROM ({query})"
    for metric, value, query in (
        ("'rows_' || table_name", "row_count", TABLE_SHAPES_SQL),
        ("'columns_' || table_name", "column_count", TABLE_SHAPES_SQL),
        ("'default_percent'", "100 * avg(target)", "FROM application_train"),
        ("'columns_with_missing'", "count(*)", MISSING_SUMMARY_SQL),
        (
            "'columns_high_missing'",
            count_where_sql("high_missing"),
            MISSING_SUMMARY_SQL,
        ),
        ("'sentinel_percent'", "sentinel_percent", SENTINEL_RATE_SQL),
        (
            "'bureau_percent_of_train'",
            "max(percent_of_train) FILTER (table_name = 'bureau')",
            KEY_COVERAGE_SQL,
        ),
        ("'mean_loans'", "mean_loans", LOANS_PER_CLIENT_SQL),
        ("'max_loans'", "max_loans", LOANS_PER_CLIENT_SQL),
        ("'mean_dpd_rate'", "mean_dpd_rate", MEAN_DPD_RATE_SQL),
        ("'late_share'", "late_share", PAYMENT_TIMELINESS_SQL),
        ("'corr_' || metric", "correlation", BEHAVIOUR_CORRELATION_SQL),
    )
)
