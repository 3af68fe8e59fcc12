"""Pearson correlations over the rows where both columns of a pair are non-null.

A correlation is null, never NaN, with fewer than two such rows or if either column is constant on them.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    get,
    inline,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from riskloom.functions.arrays import rechunk_batches, to_matrix
from riskloom.functions.columns import clip, double_array, literal_array
from riskloom.operators.relational import create_literal_df, melt

_CELLS_PER_CHUNK = 1 << 23
_MOMENTS_SCHEMA = "a int, b int, n long, mean_a double, mean_b double, saa double, sbb double, sab double"
# A centred sum of squares below this fraction of the raw sum is unreliable due to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def _pearson(sab: Column, saa: Column, sbb: Column, both_vary: Column) -> Column:
    return when(both_vary, clip(try_divide(sab, sqrt(saa) * sqrt(sbb)), -1.0, 1.0))


def _pair_measures(col_a: Column, col_b: Column) -> list[Column]:
    x = when(col_b.isNotNull(), col_a)
    y = when(col_a.isNotNull(), col_b)
    # Merged partial variances of a constant column may not be exactly 0, so compare min and max instead.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = _pearson(covar_pop(x, y), var_pop(x), var_pop(y), both_vary)
    return [count(x).alias("pair_count"), correlation.alias("correlation")]


def correlate_with_label(
    frame: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Return ``(feature, pair_count, correlation)`` for a few features, using built-in aggregates."""
    melted_df = melt(frame, features, [label], name="feature")
    feature_names_df = create_literal_df(
        frame.sparkSession, zip(features), "feature string"
    )
    by_feature = melted_df.unionByName(
        feature_names_df, allowMissingColumns=True
    ).groupBy("feature")
    return by_feature.agg(*_pair_measures(col("value"), col(label).cast("double")))


def correlate_pairs(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_a, column_b, pair_count, correlation)`` for a few columns, in one built-in aggregation.

    Each column is paired with those listed before it. An all-null placeholder row ensures that every
    pair is returned even if the input is empty.
    """
    placeholder_df = create_literal_df(
        frame.sparkSession, [(None,)], "values array<double>"
    )
    pairs = literal_array(
        ({"a": a, "b": b} for a in range(len(columns)) for b in range(a)),
        "struct<a:int,b:int>",
    )
    pairs_df = (
        frame.select(double_array(columns).alias("values"))
        .union(placeholder_df)
        .select("values", inline(pairs))
    )
    name_cols = (
        get(literal_array(columns), side).alias(f"column_{side}") for side in "ab"
    )
    measures = _pair_measures(get("values", "a"), get("values", "b"))
    return pairs_df.groupBy("a", "b").agg(*name_cols, *measures).drop("a", "b")


def screen_against_label(
    frame: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Like ``correlate_with_label``, but scales to hundreds of features and adds per-class means."""
    # Pairing a feature with an indicator that is non-null for only one class gives its mean in that class.
    classes = {"mean_negative": 0, "mean_positive": 1}
    flagged_df = frame.withColumns(
        {name: when(col(label) == value, 1) for name, value in classes.items()}
    )
    pairs_df = correlate_columns(flagged_df, features, against=[label, *classes])

    def get_pair_stat(paired_column: str, stat_column: str) -> Column:
        return F.max(when(col("column_b") == paired_column, col(stat_column)))

    return pairs_df.groupBy(col("column_a").alias("feature")).agg(
        get_pair_stat(label, "pair_count").alias("pair_count"),
        get_pair_stat(label, "correlation").alias("correlation"),
        *(get_pair_stat(name, "mean_a").alias(name) for name in classes),
    )


def correlate_columns(
    frame: DataFrame, columns: Sequence[str], against: Sequence[str] = ()
) -> DataFrame:
    """Return ``(column_a, column_b, pair_count, correlation, mean_a)`` for many column pairs.

    Each of ``columns`` is paired with all of ``against`` if given, otherwise with those listed before it.
    Two hundred columns produce twenty thousand pairs, far too many for SQL aggregates. Instead, each task
    computes partial moments for all pairs with a few matrix products, and Spark merges them per pair.
    The table is scanned once, and only the moments are shuffled.
    """
    names = [*against, *columns]
    a_start = max(len(against), 1)
    b_stop = len(against) or len(names)

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(batches, max(1, _CELLS_PER_CHUNK // len(names))):
            values = to_matrix(chunk["values"], len(names))
            yield pa.record_batch(_compute_pair_moments(values, a_start, b_stop))

    partials_df = frame.select(double_array(names).alias("values")).mapInArrow(
        compute_partial_moments, _MOMENTS_SCHEMA
    )
    all_pairs_df = frame.sparkSession.range(a_start, len(names), 1, 1).selectExpr(
        "int(id) AS a",
        f"explode(sequence(0, least(int(id), {b_stop}) - 1)) AS b",
        "0L AS n",
    )
    pair_window = Window.partitionBy("a", "b")
    n = col("n")
    moments_df = partials_df.unionByName(
        all_pairs_df, allowMissingColumns=True
    ).withColumns(
        {
            f"centre_{side}": try_divide(
                F.sum(n * col(f"mean_{side}")).over(pair_window),
                F.sum(n).over(pair_window),
            )
            for side in "ab"
        }
    )

    def merge_moments(sides: str) -> Column:
        delta_1, delta_2 = (
            col(f"mean_{side}") - col(f"centre_{side}") for side in sides
        )
        return F.sum(col(f"s{sides}") + n * delta_1 * delta_2)

    def varies(side: str) -> Column:
        return (F.max(f"s{side}{side}") > 0) | (
            F.min(f"mean_{side}") < F.max(f"mean_{side}")
        )

    correlation = _pearson(
        merge_moments("ab"),
        merge_moments("aa"),
        merge_moments("bb"),
        varies("a") & varies("b"),
    )
    return (
        moments_df.groupBy("a", "b")
        .agg(
            get(literal_array(names), "a").alias("column_a"),
            get(literal_array(names), "b").alias("column_b"),
            F.sum(n).alias("pair_count"),
            correlation.alias("correlation"),
            F.max("centre_a").alias("mean_a"),
        )
        .drop("a", "b")
    )


def _compute_pair_moments(
    values: np.ndarray, a_start: int, b_stop: int
) -> dict[str, np.ndarray]:
    """Compute the count, means and centred sums of products for each column pair in this chunk.

    Covers all pairs ``a > b`` with ``a >= a_start`` and ``b < b_stop`` that have at least one row
    where both values are present.
    """
    present = ~np.isnan(values)
    medians = np.array(
        [
            np.median(row[mask]) if mask.any() else 0.0
            for row, mask in zip(values, present)
        ]
    )
    shifted = np.where(present, values - medians[:, None], 0.0)
    indicators = present.astype(float)
    squared = shifted**2
    a, b = np.nonzero(np.tril(indicators @ indicators[:b_stop].T, -1))
    a, b = a[a >= a_start], b[a >= a_start]

    def sum_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left @ right[:b_stop].T)[a, b]

    n = sum_products(indicators, indicators)
    sum_a = sum_products(shifted, indicators)
    sum_b = sum_products(indicators, shifted)
    raw_aa = sum_products(squared, indicators)
    raw_bb = sum_products(indicators, squared)
    mean_a = medians[a] + sum_a / n
    mean_b = medians[b] + sum_b / n
    saa = raw_aa - sum_a**2 / n
    sbb = raw_bb - sum_b**2 / n
    sab = sum_products(shifted, shifted) - sum_a * sum_b / n

    # Precision is lost when a column is (nearly) constant on a pair's complete rows and far from its
    # median. Recompute such pairs from those rows alone, so a constant has a variance of exactly 0.
    for pair in np.flatnonzero(
        (saa < _CANCELLATION_THRESHOLD * raw_aa)
        | (sbb < _CANCELLATION_THRESHOLD * raw_bb)
    ):
        pair_values = values[[a[pair], b[pair]]][:, present[a[pair]] & present[b[pair]]]
        means = pair_values[:, 0] + (pair_values - pair_values[:, :1]).mean(axis=1)
        x, y = pair_values - means[:, None]
        mean_a[pair], mean_b[pair] = means
        saa[pair], sbb[pair], sab[pair] = x @ x, y @ y, x @ y

    pair_counts = {
        "a": a.astype(np.int32),
        "b": b.astype(np.int32),
        "n": n.astype(np.int64),
    }
    return {
        **pair_counts,
        "mean_a": mean_a,
        "mean_b": mean_b,
        "saa": saa,
        "sbb": sbb,
        "sab": sab,
    }
