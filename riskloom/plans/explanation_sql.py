"""DuckDB reference queries that the tests use to validate the explanation and client report jobs."""

from riskloom.plans.evaluation_sql import RISK_LABEL, TEST, TRAIN, nodes, scores_sql
from riskloom.plans.exploration_sql import (
    EXTERNAL_SCORE_COLUMNS,
    unpivot_sql,
    histogram_sql,
    unpivot_train_sql,
)
from riskloom.plans.features_sql import APPLICATIONS_SQL, with_all_features_sql

_SAMPLE_ORDER = "md5('42:' || sk_id_curr), sk_id_curr"
BACKGROUND = f"{TRAIN} ORDER BY {_SAMPLE_ORDER} LIMIT 100"


def shapley_sql(query: str, background_query: str, model_name: str, fold: str) -> str:
    """Build a query for interventional Shapley values, summed over leaves and averaged over the background.

    Each root-to-leaf path defines one interval per feature. ``passed`` is a bitmask of the
    intervals that a row falls in.
    """

    def path_bitmasks_sql(source: str) -> str:
        return f"""
            SELECT sk_id_curr, tree_id, node, bit_or(
                if(coalesce(value > above AND value <= upto, takes_null), bit, 0)
            ) AS passed
            FROM {source} JOIN intervals USING (feature) GROUP BY sk_id_curr, tree_id, node
        """

    return f"""
        WITH RECURSIVE own_nodes AS MATERIALIZED (FROM ({nodes(model_name)}) WHERE fold = {fold}),
        branches AS MATERIALIZED (
            SELECT *, unnest([left_node, right_node]) AS child, unnest([true, false]) AS is_left
            FROM own_nodes WHERE feature IS NOT NULL
        ), tests AS (
            SELECT tree_id, child AS node, feature, threshold, missing_left, is_left FROM branches
            UNION ALL
            SELECT tests.* REPLACE (child AS node) FROM tests JOIN branches USING (tree_id, node)
        ), intervals AS MATERIALIZED (
            SELECT *, 1::BIGINT << (row_number() OVER leaf - 1) AS bit,
                (1::BIGINT << count(*) OVER leaf) - 1 AS all_bits
            FROM (
                SELECT tree_id, node, tests.feature, leaf_value,
                    max(if(is_left, '-inf'::DOUBLE, tests.threshold)) AS above,
                    min(if(is_left, tests.threshold, 'inf'::DOUBLE)) AS upto,
                    bool_and(is_left = tests.missing_left) AS takes_null
                FROM tests JOIN own_nodes USING (tree_id, node)
                WHERE leaf_value IS NOT NULL GROUP BY ALL
            ) WINDOW leaf AS (PARTITION BY tree_id, node)
        ), explained AS MATERIALIZED (
            FROM ({unpivot_sql(query, "sk_id_curr", "feature")}) SEMI JOIN own_nodes USING (feature)
        ), peers AS MATERIALIZED ({unpivot_sql(background_query, "sk_id_curr", "feature")}),
        own AS MATERIALIZED ({path_bitmasks_sql("explained")}),
        other AS (
            SELECT tree_id, node, passed AS theirs,
                count(*) / (SELECT count(DISTINCT sk_id_curr) FROM peers) AS share
            FROM ({path_bitmasks_sql("peers")}) GROUP BY tree_id, node, passed
        ), effects AS (
            SELECT tree_id, node, passed, feature, sum(share * leaf_value * CASE
                WHEN theirs & bit = 0 THEN gamma(a) * gamma(b + 1) / gamma(a + b + 1)
                WHEN passed & bit = 0 THEN -gamma(a + 1) * gamma(b) / gamma(a + b + 1) END) AS effect
            FROM (
                SELECT *, bit_count(passed & ~theirs) AS a, bit_count(theirs & ~passed) AS b
                FROM (SELECT DISTINCT tree_id, node, passed FROM own) JOIN other USING (tree_id, node)
            ) JOIN intervals USING (tree_id, node)
            WHERE passed | theirs = all_bits GROUP BY tree_id, node, passed, feature
        )
        SELECT sk_id_curr, feature, value AS feature_value, coalesce(total, 0) AS shapley,
            (SELECT avg(margin) FROM ({scores_sql(background_query, model_name, f"fold = {fold}")})) AS base_value
        FROM explained LEFT JOIN (
            SELECT sk_id_curr, feature, sum(effect) AS total
            FROM own JOIN effects USING (tree_id, node, passed) GROUP BY sk_id_curr, feature
        ) USING (sk_id_curr, feature)
    """


def waterfall_sql(shapley_query: str) -> str:
    return f"""
        SELECT *, base_value + sum(shapley) OVER (PARTITION BY sk_id_curr ORDER BY step_no)
            AS running_margin
        FROM (
            SELECT sk_id_curr, least(place, 15)::INT AS step_no,
                if(count(*) = 1, min(feature), 'other features') AS feature,
                if(count(*) = 1, min(feature_value), NULL) AS feature_value,
                sum(shapley) AS shapley, min(base_value) AS base_value
            FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY sk_id_curr ORDER BY round(abs(shapley), 9) DESC, feature
                ) AS place
                FROM ({shapley_query})
            ) GROUP BY sk_id_curr, step_no
        )
    """


BACKGROUND_SAMPLE_SQL = f"""
    SELECT sk_id_curr, (row_number() OVER (ORDER BY {_SAMPLE_ORDER}))::INT AS draw_no FROM ({BACKGROUND})
"""

BASE_VALUE_SQL = f"""
    SELECT count(*) AS background_rows, avg(margin) AS base_value
    FROM ({scores_sql(BACKGROUND, "form", "fold = 1")})
"""

SHAPLEY_VALUES_SQL = shapley_sql(TEST, BACKGROUND, "form", "1")
HISTORY_SHAPLEY_VALUES_SQL = shapley_sql(
    with_all_features_sql(TEST), with_all_features_sql(BACKGROUND), "full", "1"
)

SHAPLEY_WATERFALL_SQL = (
    f"SELECT * EXCLUDE (base_value) FROM ({waterfall_sql(SHAPLEY_VALUES_SQL)})"
)
HISTORY_WATERFALL_SQL = (
    f"SELECT * EXCLUDE (base_value) FROM ({waterfall_sql(HISTORY_SHAPLEY_VALUES_SQL)})"
)

SHAPLEY_GLOBAL_IMPORTANCE_SQL = f"""
    SELECT *, (row_number() OVER (ORDER BY round(mean_abs_shapley, 9) DESC, feature))::INT AS rank_no
    FROM (
        SELECT feature, avg(abs(shapley)) AS mean_abs_shapley, avg(shapley) AS mean_shapley
        FROM ({shapley_sql(TRAIN, BACKGROUND, "form", "1")}) GROUP BY feature
    ) JOIN (
        SELECT feature, count(*) AS split_count FROM ({nodes("form")}) WHERE fold = 1 GROUP BY feature
    ) USING (feature)
"""


def _round_sql(expr: str, scale: int) -> str:
    return f"round_even({expr} * {scale}, 0) / {scale}"


_PROFILE = {
    "age_years": _round_sql("abs(days_birth) / 365", 10),
    "income_k": _round_sql("amt_income_total / 1000", 10),
    "credit_k": _round_sql("amt_credit / 1000", 10),
    "annuity_k": _round_sql("coalesce(amt_annuity, 0) / 1000", 10),
    "goods_price_k": _round_sql("coalesce(amt_goods_price, 0) / 1000", 10),
    "employment_years": _round_sql(
        "if(days_employed < 0, -days_employed, 0) / 365", 10
    ),
    "children": "cnt_children::DOUBLE",
    "family_members": "coalesce(cnt_fam_members, 0)",
    **{
        f"ext_source_{i}": _round_sql(f"coalesce(ext_source_{i}, 0)", 1000)
        for i in (1, 2, 3)
    },
    "region_rating": "coalesce(region_rating_client, 0)::DOUBLE",
}

CLIENT_PROFILE_SQL = f"""
    SELECT split, sk_id_curr, {", ".join(f"{expr} AS {name}" for name, expr in _PROFILE.items())}
    FROM ({APPLICATIONS_SQL})
"""

_COMPARISON_COLUMNS = (
    f"amt_income_total, amt_credit, amt_annuity, {EXTERNAL_SCORE_COLUMNS}"
)


def population_comparison_sql(from_clause: str) -> str:
    return f"""
        WITH population AS MATERIALIZED (
            {histogram_sql(f"SELECT *, 50 AS bins FROM ({unpivot_train_sql(_COMPARISON_COLUMNS)})", "column_name")}
        )
        SELECT sk_id_curr, client.column_name, value AS client_value,
            (SELECT coalesce(sum(bin_count), 0) FROM population AS whole
                WHERE whole.column_name = client.column_name)::BIGINT AS population_count,
            bin_no, bin_low, bin_high, bin_count
        FROM ({unpivot_sql(f"SELECT sk_id_curr, {_COMPARISON_COLUMNS} {from_clause}", "sk_id_curr")}) AS client
        LEFT JOIN population ON population.column_name = client.column_name
            AND value >= bin_low AND if(bin_no = 49, value <= high, value < bin_high)
    """


CLIENT_VS_POPULATION_SQL = population_comparison_sql(TEST)

PROFILE_ENTRIES = ", ".join(
    f"struct_pack(measure := '{name}', measure_value := {expr})"
    for name, expr in _PROFILE.items()
)

CLIENT_REPORT_SQL = f"""
    SELECT sk_id_curr, score, {RISK_LABEL} AS risk_label, base_value,
        [{PROFILE_ENTRIES}] AS profile, population, waterfall
    FROM application_test JOIN ({scores_sql(TEST, "form", "fold = 1")}) USING (sk_id_curr)
    JOIN (
        SELECT sk_id_curr,
            list(struct_pack(column_name, client_value, bin_no, bin_count) ORDER BY column_name)
                AS population
        FROM ({CLIENT_VS_POPULATION_SQL}) GROUP BY sk_id_curr
    ) USING (sk_id_curr)
    JOIN (
        SELECT sk_id_curr, min(base_value) AS base_value,
            list(struct_pack(step_no, feature, feature_value, shapley) ORDER BY step_no) AS waterfall
        FROM ({waterfall_sql(SHAPLEY_VALUES_SQL)}) GROUP BY sk_id_curr
    ) USING (sk_id_curr)
"""
