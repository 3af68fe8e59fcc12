"""DuckDB reference queries for the feature screening jobs, used as expected results in tests."""

from riskloom.plans.evaluation_sql import auc
from riskloom.plans.exploration_sql import unpivot_sql, pearson_sql
from riskloom.plans.features_sql import (
    NAMED_MATRIX_SQL,
    STRING_COLUMNS,
    count_where_sql,
)

_UNPIVOTED_MATRIX = unpivot_sql(
    NAMED_MATRIX_SQL, "split, sk_id_curr, target", "feature"
)

FEATURE_TARGET_CORRELATION_SQL = f"""
    SELECT feature, {pearson_sql("value", "target")},
        avg(value) FILTER (target = 0) AS mean_repaid, avg(value) FILTER (target = 1) AS mean_default
    FROM ({_UNPIVOTED_MATRIX}) WHERE split = 'train' GROUP BY feature
"""

FEATURE_MISSING_SUMMARY_SQL = f"""
    SELECT feature, feature_no,
        {count_where_sql("split = 'train' AND value IS NULL")} AS train_missing,
        {count_where_sql("split = 'test' AND value IS NULL")} AS test_missing,
        100 * train_missing / nullif({count_where_sql("split = 'train'")}, 0) AS train_missing_percent,
        100 * test_missing / nullif({count_where_sql("split = 'test'")}, 0) AS test_missing_percent
    FROM (
        SELECT column_name AS feature, (row_number() OVER ())::INT AS feature_no
        FROM (DESCRIBE SELECT * EXCLUDE (split, sk_id_curr, target) FROM ({NAMED_MATRIX_SQL}))
    ) LEFT JOIN ({_UNPIVOTED_MATRIX}) USING (feature) GROUP BY feature, feature_no
"""

REDUNDANT_FEATURE_PAIRS_SQL = f"""
    WITH known AS MATERIALIZED (FROM ({_UNPIVOTED_MATRIX}) WHERE split = 'train' AND value IS NOT NULL)
    SELECT a.feature AS feature_a, b.feature AS feature_b, {pearson_sql("a.value", "b.value")}
    FROM known AS a JOIN known AS b ON a.sk_id_curr = b.sk_id_curr AND a.feature < b.feature
    GROUP BY a.feature, b.feature HAVING pair_count >= 3 AND abs(correlation) >= 0.95
"""

_UNPIVOTED_FORM = unpivot_sql(
    f"SELECT * EXCLUDE (sk_id_curr, {', '.join(STRING_COLUMNS)}) FROM application_train",
    "target",
    "feature",
)

FEATURE_AUC_RANKING_SQL = f"""
    SELECT *, (row_number() OVER (ORDER BY round(strength, 9) DESC NULLS LAST, feature))::INT AS rank_no
    FROM (SELECT *, greatest(auc, 1 - auc) AS strength FROM ({auc(_UNPIVOTED_FORM, "value", "feature")}))
"""
