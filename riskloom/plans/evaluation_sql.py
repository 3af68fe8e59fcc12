"""DuckDB reference queries that the tests use to validate the model evaluation jobs."""

from riskloom.plans.exploration_sql import CATEGORICAL_COLUMNS, unpivot_sql
from riskloom.plans.features_sql import count_where_sql, with_all_features_sql

TRAIN = "FROM application_train"
TEST = "FROM application_test"
OWN_FOLD = "(1 + (sk_id_curr % 5 + 5) % 5)"
SCORE = "1 / (1 + exp(-margin))"
RISK_LABEL = "CASE WHEN score > 0.5 THEN 'HIGH RISK' ELSE 'LOW RISK' END"


def nodes(model_name: str) -> str:
    return f"""SELECT tree_id, fold, round_no, generate_subscripts(nodes, 1) - 1 AS node,
        unnest(nodes, recursive := true) FROM model_trees WHERE model_name = '{model_name}'"""


def leaves_sql(
    query: str, model_name: str, tree_filter: str, key: str = "sk_id_curr"
) -> str:
    """Build a recursive query that finds each row's leaf in every tree matching ``tree_filter``."""
    return f"""
        WITH RECURSIVE walkers AS MATERIALIZED ({query}),
        tree_nodes AS MATERIALIZED ({nodes(model_name)}),
        inputs AS MATERIALIZED (
            FROM ({unpivot_sql("FROM walkers", key, "feature")}) SEMI JOIN tree_nodes USING (feature)
        ), walk AS (
            SELECT {key}, tree_id, 0 AS node
            FROM (SELECT {key} FROM walkers) JOIN tree_nodes ON node = 0 AND {tree_filter}
            UNION ALL
            SELECT {key}, tree_id,
                CASE WHEN coalesce(value <= threshold, missing_left) THEN left_node ELSE right_node END
            FROM walk JOIN tree_nodes USING (tree_id, node) JOIN inputs USING ({key}, feature)
        )
        SELECT {key}, fold, round_no, leaf_value
        FROM walk JOIN tree_nodes USING (tree_id, node) WHERE feature IS NULL
    """


def scores_sql(
    query: str, model_name: str, tree_filter: str, key: str = "sk_id_curr"
) -> str:
    return f"""SELECT {key}, fold, sum(leaf_value) AS margin, {SCORE} AS score
        FROM ({leaves_sql(query, model_name, tree_filter, key)}) GROUP BY {key}, fold"""


def mean_scores_sql(query: str, model_name: str, key: str = "sk_id_curr") -> str:
    return f"SELECT {key}, avg(score) AS score FROM ({scores_sql(query, model_name, 'true', key)}) GROUP BY {key}"


def join_labels_sql(query: str) -> str:
    return f"FROM (SELECT sk_id_curr, target {TRAIN}) JOIN ({query}) USING (sk_id_curr)"


def auc(query: str, score_col: str, group_cols: str) -> str:
    """Build a query that computes AUC with the rank-sum formula, using average ranks for ties."""
    return f"""
        SELECT {group_cols},
            {count_where_sql(f"target = 1 AND {score_col} IS NOT NULL")} AS positives,
            {count_where_sql(f"target = 0 AND {score_col} IS NOT NULL")} AS negatives,
            (sum(place) FILTER (target = 1 AND {score_col} IS NOT NULL) - positives * (positives + 1) / 2)
                / nullif(positives * negatives, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY {score_col} NULLS LAST)
                + (count(*) OVER (PARTITION BY {group_cols}, {score_col}) - 1) / 2 AS place
            FROM ({query})
        ) GROUP BY {group_cols}
    """


def auc_by_fold_sql(query: str) -> str:
    return auc(
        f"SELECT target, score, unnest([fold, 0]) AS fold FROM ({query})",
        "score",
        "fold",
    )


def exemplars_sql(query: str) -> str:
    return f"""
        (SELECT CASE WHEN (score >= 0.5)::INT = target THEN 'correct' ELSE 'wrong' END AS client_role,
            sk_id_curr, target, score AS oof_score
        FROM ({query})
        QUALIFY row_number() OVER (PARTITION BY client_role ORDER BY abs(margin) DESC, sk_id_curr) = 1)
        UNION ALL (SELECT 'test', sk_id_curr, NULL, NULL {TEST} ORDER BY sk_id_curr LIMIT 1)
    """


def _staged_margins_sql(tree_filter: str) -> str:
    return join_labels_sql(f"""
        SELECT *, sum(leaf_value) OVER (PARTITION BY sk_id_curr ORDER BY round_no) AS margin,
            {OWN_FOLD} = fold AS held_out
        FROM ({leaves_sql(TRAIN, "form", tree_filter)})
    """)


FORM_SCORES_SQL = join_labels_sql(scores_sql(TRAIN, "form", f"fold = {OWN_FOLD}"))
FULL_SCORES_SQL = join_labels_sql(
    scores_sql(with_all_features_sql(TRAIN), "full", f"fold = {OWN_FOLD}")
)

OUT_OF_FOLD_SCORES_SQL = f"""
    SELECT *, (score >= 0.5)::INT AS predicted, predicted = target AS is_correct,
        abs(score - 0.5) AS confidence, {RISK_LABEL} AS risk_label
    FROM ({FORM_SCORES_SQL})
"""

FOLD_AUC_SQL = auc_by_fold_sql(FORM_SCORES_SQL)

BEST_FOLD_SQL = (
    f"FROM ({FOLD_AUC_SQL}) WHERE fold > 0 ORDER BY auc DESC NULLS LAST, fold LIMIT 1"
)

CV_SUMMARY_SQL = f"""
    WITH aucs AS MATERIALIZED ({FOLD_AUC_SQL})
    SELECT count(*)::INT AS folds, avg(auc) AS mean_auc, stddev_pop(auc) AS std_auc,
        first(fold ORDER BY auc DESC, fold) AS best_fold, max(auc) AS best_auc,
        (SELECT auc FROM aucs WHERE fold = 0) AS oof_auc
    FROM aucs WHERE fold > 0 AND auc IS NOT NULL
"""

LEARNING_CURVE_SQL = f"""
    SELECT round_no, max(auc) FILTER (NOT held_out) AS train_auc, max(auc) FILTER (held_out) AS valid_auc
    FROM ({auc(_staged_margins_sql("fold = 1"), "margin", "round_no, held_out")}) GROUP BY round_no
"""

EARLY_STOPPING_SQL = f"""
    WITH RECURSIVE curves AS MATERIALIZED (
        {auc(_staged_margins_sql(f"fold = {OWN_FOLD}"), "margin", "fold, round_no")}
    ), progress AS (
        SELECT fold, 1 AS best_round, auc AS best_auc, 1 AS last_round
        FROM curves WHERE round_no = 1 AND auc IS NOT NULL
        UNION ALL
        SELECT fold, if(auc > best_auc, round_no, best_round), greatest(auc, best_auc), round_no
        FROM progress JOIN curves USING (fold)
        WHERE round_no = last_round + 1 AND last_round - best_round < 100
    )
    SELECT *, last_round - best_round = 100 AS stopped_early FROM progress
    QUALIFY last_round = max(last_round) OVER (PARTITION BY fold)
"""

SPLIT_IMPORTANCE_SQL = f"""
    SELECT fold, feature, count(*) AS split_count,
        (row_number() OVER (PARTITION BY fold ORDER BY count(*) DESC, feature))::INT AS rank_no
    FROM ({nodes("full")}) WHERE feature IS NOT NULL GROUP BY fold, feature QUALIFY rank_no <= 30
"""

EXEMPLARS_SQL = exemplars_sql(FORM_SCORES_SQL)

THRESHOLD_SWEEP_SQL = f"""
    SELECT cutoff_percent,
        {count_where_sql("flagged AND target = 1")} AS true_positives,
        {count_where_sql("flagged AND target = 0")} AS false_positives,
        {count_where_sql("NOT flagged AND target = 1")} AS false_negatives,
        {count_where_sql("NOT flagged AND target = 0")} AS true_negatives,
        avg(flagged::INT) FILTER (target = 1) AS true_positive_rate,
        avg(flagged::INT) FILTER (target = 0) AS false_positive_rate,
        avg((flagged::INT = target)::INT) AS accuracy,
        avg(1 - target) AS always_repaid_accuracy
    FROM (
        SELECT *, score >= cutoff_percent / 100 AS flagged
        FROM (SELECT unnest(range(101))::INT AS cutoff_percent) LEFT JOIN ({FORM_SCORES_SQL}) ON true
    ) GROUP BY cutoff_percent
"""

SCORE_DECILES_SQL = f"""
    SELECT decile, count(*) AS clients, sum(target)::BIGINT AS defaults, avg(target) AS default_rate,
        min(score) AS min_score, avg(score) AS mean_score, max(score) AS max_score,
        sum(sum(target)) OVER (ORDER BY decile) / nullif(sum(sum(target)) OVER (), 0) AS captured_share
    FROM (
        SELECT *, (1 + 10 * (row_number() OVER (ORDER BY margin DESC, sk_id_curr) - 1)
            // count(*) OVER ())::INT AS decile
        FROM ({FORM_SCORES_SQL})
    ) GROUP BY decile
"""

SEGMENT_AUC_SQL = f"""
    WITH segments AS MATERIALIZED (
        FROM (FROM ({FORM_SCORES_SQL}) JOIN (SELECT sk_id_curr, {CATEGORICAL_COLUMNS} {TRAIN}) USING (sk_id_curr))
        UNPIVOT (category FOR column_name IN ({CATEGORICAL_COLUMNS}))
    )
    SELECT * EXCLUDE (positives, negatives) FROM (
        SELECT column_name, category, count(*) AS clients, sum(target)::BIGINT AS defaults,
            avg(target) AS default_rate, avg(score) AS mean_score,
            avg((score > 0.5)::INT) AS high_risk_share
        FROM segments GROUP BY column_name, category
    ) JOIN ({auc("FROM segments", "score", "column_name, category")}) USING (column_name, category)
"""

_HISTORY_TABLE_COUNT = " + ".join(
    f"(EXISTS (FROM {table} AS past WHERE past.sk_id_curr = form.sk_id_curr))::INT"
    for table in (
        "bureau",
        "previous_application",
        "pos_cash_balance",
        "credit_card_balance",
        "installments_payments",
    )
)

HISTORY_UPLIFT_SQL = f"""
    WITH compared AS MATERIALIZED (
        SELECT *, unnest([histories::VARCHAR, 'all']) AS history_sources FROM (
            SELECT form.target, form.score AS form_score, whole.score AS full_score,
                {_HISTORY_TABLE_COUNT} AS histories
            FROM ({FORM_SCORES_SQL}) AS form JOIN ({FULL_SCORES_SQL}) AS whole USING (sk_id_curr)
        )
    )
    SELECT history_sources, clients, form.positives AS defaults, form.auc AS form_auc,
        whole.auc AS full_auc, label_changes
    FROM (
        SELECT history_sources, count(*) AS clients,
            {count_where_sql("(form_score > 0.5) <> (full_score > 0.5)")} AS label_changes
        FROM compared GROUP BY history_sources
    )
    JOIN ({auc("FROM compared", "form_score", "history_sources")}) AS form USING (history_sources)
    JOIN ({auc("FROM compared", "full_score", "history_sources")}) AS whole USING (history_sources)
"""

RESULTS_SUMMARY_SQL = f"""
    SELECT fold, positives + negatives AS clients, positives / clients AS default_rate,
        negatives / clients AS always_repaid_accuracy, auc,
        coalesce(auc >= 0.55, false) AS meets_minimum, coalesce(auc >= 0.62, false) AS meets_stretch,
        208 AS feature_count
    FROM ({auc_by_fold_sql(FULL_SCORES_SQL)})
"""
