"""DuckDB reference queries for the data quality checks, used as expected results in tests."""

from riskloom.plans.exploration_sql import unpivot_sql
from riskloom.plans.features_sql import (
    APPLICATIONS_SQL,
    STRING_COLUMNS,
    count_where_sql,
)

_LOAN_HISTORIES = ("pos_cash_balance", "credit_card_balance", "installments_payments")
_FOREIGN_KEYS = [
    *(
        (child, "sk_id_curr", f"({APPLICATIONS_SQL})")
        for child in ("bureau", "previous_application")
    ),
    *((child, "sk_id_curr", f"({APPLICATIONS_SQL})") for child in _LOAN_HISTORIES),
    *((child, "sk_id_prev", "previous_application") for child in _LOAN_HISTORIES),
    ("bureau_balance", "sk_id_bureau", "bureau"),
]

KEY_INTEGRITY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{child}' AS child_table, '{key}' AS key_column, count(*) AS row_count,
        count(*) - count({key}) AS null_key_rows, count(DISTINCT {key}) AS distinct_keys,
        count({key}) FILTER (orphan) AS orphan_rows, count(DISTINCT {key}) FILTER (orphan) AS orphan_keys,
        (SELECT count(DISTINCT {key}) FROM {parent} ANTI JOIN {child} USING ({key})) AS childless_parents,
        (SELECT coalesce(max(n), 0) FROM (SELECT count({key}) AS n FROM {child} GROUP BY {key}))
            AS max_rows_per_key
    FROM (SELECT {key}, {key} NOT IN (SELECT {key} FROM {parent}) AS orphan FROM {child})"""
    for child, key, parent in _FOREIGN_KEYS
)

HISTORY_GRAIN_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {key} AS loan_id, months_balance, count(*) AS row_count,
        count(DISTINCT whole_row) AS versions
    FROM {table} AS whole_row WHERE months_balance IS NOT NULL
    GROUP BY {key}, months_balance HAVING count(*) > 1"""
    for table, key in (
        ("bureau_balance", "sk_id_bureau"),
        ("pos_cash_balance", "sk_id_prev"),
        ("credit_card_balance", "sk_id_prev"),
    )
)


def _cumulative_counts_sql(columns: str, value_type: str) -> str:
    unpivoted = unpivot_sql(
        f"SELECT {columns} FROM ({APPLICATIONS_SQL})", "split", value_type=value_type
    )
    return f"""
        SELECT *, sum(a) OVER whole AS all_a, sum(b) OVER whole AS all_b,
            sum(a) OVER so_far AS upto_a, sum(b) OVER so_far AS upto_b
        FROM (
            SELECT column_name, value, {count_where_sql("split = 'train' AND value IS NOT NULL")} AS a,
                {count_where_sql("split = 'test' AND value IS NOT NULL")} AS b
            FROM ({unpivoted}) GROUP BY column_name, value
        ) WINDOW whole AS (PARTITION BY column_name), so_far AS (PARTITION BY column_name ORDER BY value)
    """


TRAIN_TEST_DRIFT_SQL = f"""
    SELECT column_name, 'numeric' AS column_kind, sum(a)::BIGINT AS train_values,
        sum(b)::BIGINT AS test_values,
        max(abs(upto_a / nullif(all_a, 0) - upto_b / nullif(all_b, 0))) AS distance
    FROM ({_cumulative_counts_sql(f"* EXCLUDE (sk_id_curr, target, {', '.join(STRING_COLUMNS)})", "DOUBLE")}) GROUP BY column_name
    UNION ALL
    SELECT column_name, 'text', sum(a)::BIGINT, sum(b)::BIGINT,
        sum(abs(a / nullif(all_a, 0) - b / nullif(all_b, 0))) / 2
    FROM ({_cumulative_counts_sql(f"split, {', '.join(STRING_COLUMNS)}", "VARCHAR")}) GROUP BY column_name
"""
