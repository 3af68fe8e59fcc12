"""Test general-purpose operators against NumPy, pandas or brute force, using large-data query plans."""

import random
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, nanvl, rand, spark_partition_id
from riskloom.operators import target_encoding
from riskloom.operators.auc import bounded_auc, roc_auc
from riskloom.operators.correlation import (
    correlate_columns,
    correlate_with_label,
    screen_against_label,
)
from riskloom.operators.drift import compute_column_drift
from riskloom.operators.encoding import encode, fit_dictionary
from riskloom.operators.evaluation import (
    confusion_by_cutoff,
    find_early_stopping_rounds,
)
from riskloom.operators.ranking import (
    magnitude_bucket,
    rank_rows,
    slice_by_magnitude,
    slice_by_range,
)
from riskloom.operators.relational import (
    join_rollup_salted,
    broadcast_if_small,
    collect_bounded,
    is_small,
    create_literal_df,
)
from riskloom.operators.sampling import assign_stratified_folds
from riskloom.sources.tables import read_table
from tests.made_up import CATEGORIES
from tests.support import pairwise_auc, get_physical_plan, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_ranks_are_exact_across_partitions_with_skew_null_keys_and_ties(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["big"] * 8 + ["small", None]), rng.randrange(3), row_id)
        for row_id in range(3000)
    ]
    df = create_literal_df(spark, rows, "g string, x int, id int").repartition(5)
    ranks = {
        row.id: row.rank_no for row in rank_rows(df, [desc("x"), "id"], ["g"]).collect()
    }
    for group in ("big", "small", None):
        members = sorted((-x, row_id) for g, x, row_id in rows if g == group)
        assert [ranks[row_id] for _, row_id in members] == list(
            range(1, len(members) + 1)
        )


def test_magnitude_buckets_are_non_decreasing(spark):
    magnitudes = [
        5e-324,
        1e-300,
        1e-9,
        0.5,
        np.nextafter(1, 0),
        1.0,
        np.nextafter(1, 2),
        365243.0,
        1.7e308,
    ]
    values = sorted(
        [0.0, *map(float, magnitudes), *(-float(magnitude) for magnitude in magnitudes)]
    )
    buckets = (
        create_literal_df(spark, zip(values), "x double")
        .select(magnitude_bucket("x"))
        .collect()
    )
    assert buckets == sorted(buckets)


def test_range_slices_are_balanced_and_ordered_for_clustered_values(spark):
    clustered_df = spark.range(4000).selectExpr(
        "id % 4 = 0 AS g", "1.7e9 + id / 1000 AS x"
    )
    slices = (
        slice_by_range(clustered_df, ["g"], "x")
        .toPandas()
        .sort_values(["g", "x"])["_slice"]
    )
    assert slices.is_monotonic_increasing and slices.value_counts().max() < 800


def test_folds_are_balanced_shuffled_and_independent_of_partitioning(spark):
    df = spark.range(1003).selectExpr("id AS sk_id_curr", "int(id % 11 = 0) AS target")
    folds = assign_stratified_folds(df).toPandas().sort_values("sk_id_curr")
    fold_sizes = pd.crosstab(folds.target, folds.fold)
    assert list(fold_sizes.columns) == [1, 2, 3, 4, 5] and len(folds) == 1003
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    assert abs(folds.sk_id_curr.corr(folds.fold)) < 0.1
    expected = list(folds.itertuples(index=False, name=None))
    assert (
        collect_sorted_tuples(assign_stratified_folds(df.repartition(3, rand(1))))
        == expected
    )
    assert collect_sorted_tuples(assign_stratified_folds(df, seed=43)) != expected


@pytest.mark.parametrize(
    "inline_categories, longest", [(256, 1000), (2, 1000), (256, 5000)]
)
def test_encoding_uses_code_point_order_whether_inlined_or_joined(
    spark, inline_categories, longest
):
    categories = [*CATEGORIES, "b" * longest]
    train_values = [*categories, *["a"] * 30, None]
    dictionary = fit_dictionary(
        create_literal_df(spark, zip(train_values), "kind string"), ["kind"]
    )
    values = [*train_values, "never seen", ""]
    df = create_literal_df(spark, enumerate(values), "sk_id_curr long, kind string")
    encoded_df = encode(df, dictionary, ["kind"], inline_categories=inline_categories)
    codes = {category: code for code, category in enumerate(sorted(categories))}
    assert collect_sorted_tuples(encoded_df) == [
        (row_id, codes.get(value, -1)) for row_id, value in enumerate(values)
    ]
    assert ("Join" in get_physical_plan(encoded_df)) == (
        inline_categories == 2 or longest == 5000
    )


def test_broadcast_and_collect_respect_row_limit(spark):
    df = spark.range(100)
    assert "BroadcastHashJoin" in get_physical_plan(
        df.join(broadcast_if_small(df, max_rows=100), "id")
    )
    joined_df = df.join(broadcast_if_small(df, max_rows=99), "id")
    assert "Broadcast" not in get_physical_plan(joined_df) and joined_df.count() == 100
    with pytest.raises(ValueError, match="at most 99 rows"):
        collect_bounded(df, 99, "the test")


def test_join_side_too_large_to_broadcast_is_computed_once(spark):
    rows_computed = spark.sparkContext.accumulator(0)

    def count_batch_rows(batches):
        for batch in batches:
            rows_computed.add(batch.num_rows)
            yield batch

    right_df = broadcast_if_small(
        spark.range(1000).mapInArrow(count_batch_rows, "id long"), max_rows=10
    )
    assert spark.range(1000).join(right_df, "id").count() == rows_computed.value == 1000
    assert not is_small(spark.range(70).selectExpr("repeat('x', 1000000) AS wide"))


@pytest.mark.parametrize("broadcast", [True, False])
def test_target_encoding_uses_out_of_fold_rates(spark, monkeypatch, broadcast):
    monkeypatch.setattr(target_encoding, "is_small", lambda _: broadcast)
    labelled = [
        (1, 1, "a", 1),
        (2, 2, "a", 1),
        (3, 2, None, 0),
        (4, 3, None, 0),
        (5, 3, "A", 0),
    ]
    unlabelled = [(6, None, "a", None), (7, None, "unseen", None)]
    df = create_literal_df(
        spark, labelled + unlabelled, "id long, fold int, kind string, target int"
    )
    rates = target_encoding.fit_target_rates(
        df.dropna(subset=["fold"]), ["kind"], "target", smoothing=2
    )
    encoded_rows = collect_sorted_tuples(
        target_encoding.encode_by_target(df, rates, ["kind"], ["id", "fold"])
    )
    assert [rate for _, _, rate in encoded_rows] == pytest.approx(
        [1 / 2, 5 / 9, 2 / 9, 4 / 9, 2 / 3, 0.7, 0.4]
    )


def test_salted_join_spreads_skewed_key_across_partitions(spark):
    skewed_df = spark.range(4000).selectExpr("id", "if(id % 4 = 0, id, -1) AS key")
    lookup_df = spark.range(-1, 2000).selectExpr("id AS key", "id * 10 AS found")
    joined_df = join_rollup_salted(
        skewed_df, "key", lookup_df, ["id"], rows_per_share=100
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        skewed_df.join(lookup_df, "key", "left")
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1300
    )


@pytest.fixture
def measurements() -> pd.DataFrame:
    rng = np.random.default_rng(3)
    x = rng.normal(size=400)
    rare_mask = np.arange(400) % 9 == 0
    return pd.DataFrame(
        {
            "label": (x + rng.normal(size=400) > 1).astype(int),
            "x": np.where(rng.random(400) < 0.3, np.nan, x),
            "far_from_zero": 1e9 + np.round(x * 64) / 8,
            "constant": 0.1,
            "rare": np.where(rare_mask, x, np.nan),
            "constant_where_rare": np.where(rare_mask, 1e6 / 3, x),
            "empty": np.nan,
        }
    )


def _to_spark_df(spark, pdf: pd.DataFrame):
    df = spark.createDataFrame(pdf)
    return df.select(*(nanvl(name, lit(None)).alias(name) for name in pdf)).repartition(
        4
    )


def _expected_correlation(pdf: pd.DataFrame, col_a: str, col_b: str) -> tuple:
    non_null = pdf[[col_a, col_b]].dropna()
    has_variance = non_null.nunique().min() > 1
    return len(non_null), (
        pytest.approx(non_null[col_a].corr(non_null[col_b]), abs=1e-7)
        if has_variance
        else None
    )


def test_correlations_use_pairwise_complete_rows_and_are_null_for_constants(
    spark, measurements
):
    pairs = correlate_columns(
        _to_spark_df(spark, measurements), list(measurements)
    ).collect()
    assert len(pairs) == 21
    for pair in pairs:
        expected = _expected_correlation(measurements, pair.column_a, pair.column_b)
        assert (pair.pair_count, pair.correlation) == expected, pair


@pytest.mark.parametrize("correlate", [correlate_with_label, screen_against_label])
def test_label_correlations_include_every_feature(spark, measurements, correlate):
    features = list(measurements)[1:]
    rows = correlate(_to_spark_df(spark, measurements), features, "label").collect()
    assert {row.feature: (row.pair_count, row.correlation) for row in rows} == {
        name: _expected_correlation(measurements, name, "label") for name in features
    }


@pytest.fixture
def scored_groups() -> dict[str, list[tuple[float, int]]]:
    rng = random.Random(4)
    labels = [int(rng.random() < 0.3) for _ in range(600)]
    return {
        "by hand": [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1), (0.9, 0)],
        "signed": [(rng.gauss(label, 2), label) for label in labels],
        "tied": [
            (rng.choice([0.0, -0.0, 0.5, float(label)]), label) for label in labels
        ],
        "crowded": [
            (0.08 + (rng.random() + label / 2) * 1e-9, label) for label in labels
        ],
        "one class": [(0.1, 0), (0.2, 0)],
    }


def _create_scores_df(spark, groups):
    rows = [
        (name, *row)
        for name, group_rows in groups.items()
        for row in [*group_rows, (None, 1)]
    ]
    return create_literal_df(
        spark, rows, "name string, score double, label int"
    ).repartition(3)


@pytest.mark.parametrize("slicing", [slice_by_range, slice_by_magnitude])
def test_auc_matches_brute_force_pairwise_auc(spark, scored_groups, slicing):
    measure = partial(
        roc_auc,
        _create_scores_df(spark, scored_groups),
        "score",
        "label",
        slicing=slicing,
    )
    aucs = {row.name: row.auc for row in measure(by=["name"]).collect()}
    assert aucs == {
        name: pairwise_auc(*zip(*rows)) for name, rows in scored_groups.items()
    }
    assert aucs["by hand"] == 3.5 / 6
    all_rows = [row for rows in scored_groups.values() for row in rows]
    assert measure().first().auc == pairwise_auc(*zip(*all_rows))


def test_auc_bounds_hold_even_when_all_scores_share_a_bucket(spark, scored_groups):
    bounds = bounded_auc(
        _create_scores_df(spark, scored_groups), "score", "label", ["name"]
    ).collect()
    assert sorted(row.name for row in bounds) == sorted(scored_groups)
    for row in bounds:
        exact = pairwise_auc(*zip(*scored_groups[row.name]))
        assert row.positives + row.negatives == len(scored_groups[row.name])
        if exact is None:
            assert (row.auc_low, row.auc_estimate, row.auc_high) == (None, None, None)
        else:
            assert (
                row.auc_low
                <= min(exact, row.auc_estimate)
                <= max(exact, row.auc_estimate)
                <= row.auc_high
            )
            assert row.auc_high - row.auc_low <= 0.002


def test_numeric_drift_equals_kolmogorov_smirnov_statistic(spark):
    rng = np.random.default_rng(5)
    train = np.round(rng.normal(size=900), 2)
    test = np.round(rng.normal(0.2, 2, size=300), 1)
    dfs = (
        create_literal_df(spark, zip([*values.tolist(), None]), "x double")
        for values in (train, test)
    )
    ks_stat = max(
        abs((train <= x).mean() - (test <= x).mean()) for x in (*train, *test)
    )
    assert collect_sorted_tuples(compute_column_drift(*dfs, ["x"])) == [
        ("x", "numeric", 900, 300, pytest.approx(ks_stat))
    ]


def test_early_stopping_ignores_ties_and_improvements_after_stopping(spark):
    curves = {
        1: [0.6, 0.7, 0.7, 0.69, 0.75],
        2: [0.6, 0.5, 0.7, 0.6],
        3: [0.7, 0.6, 0.6],
        4: [None],
    }
    rows = [
        (fold, round_no, auc)
        for fold, aucs in curves.items()
        for round_no, auc in enumerate(aucs, 1)
    ]
    result_df = find_early_stopping_rounds(
        create_literal_df(spark, rows, "fold int, round_no int, auc double"), patience=2
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 2, 0.7, 4, True),
        (2, 3, 0.7, 4, False),
        (3, 1, 0.7, 3, True),
    ]


def test_score_equal_to_cutoff_is_classified_positive(spark):
    thresholds = [cutoff / 100 for cutoff in range(101)]
    scores = [
        float(np.nextafter(threshold, direction))
        for threshold in thresholds
        for direction in (0, threshold, 1)
    ]
    df = create_literal_df(
        spark, [(score, 1) for score in scores], "score double, target int"
    )
    confusion_df = confusion_by_cutoff(df)
    assert collect_sorted_tuples(
        confusion_df.select("cutoff_percent", "true_positives")
    ) == [
        (cutoff, sum(score >= cutoff / 100 for score in scores))
        for cutoff in range(101)
    ]
