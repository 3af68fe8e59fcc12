"""Area under the ROC curve: exact, or within guaranteed bounds at a fraction of the cost.

AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
counting as half. Pairs are never materialized: counting the negatives below each distinct score is enough.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from riskloom.functions.tallies import count_wins
from riskloom.operators.ranking import magnitude_bucket, slice_by_range
from riskloom.operators.relational import filter_by_keys
from riskloom.operators.rollup import sum_or_zero
from riskloom.sources.storage import checkpoint

POOLED_FOLD = 0


def with_pooled_group(
    df: DataFrame, group_column: str = "fold", pooled_value: object = POOLED_FOLD
) -> DataFrame:
    """Emit each row twice in a single scan: once in its own group and once in a pooled group of all rows."""
    return df.withColumn(group_column, explode(array(group_column, lit(pooled_value))))


def _class_counts(score: str, label: str) -> list[Column]:
    has_score = col(score).isNotNull()
    return [
        count_if(has_score & (col(label) == 1)).alias("positives"),
        count_if(has_score & (col(label) == 0)).alias("negatives"),
    ]


def _pair_count() -> Column:
    """Return the number of (positive, negative) pairs as a double, since the product can overflow 64 bits."""
    return col("positives").cast("double") * col("negatives")


def _merge_ranges(
    ranges: DataFrame,
    group_columns: Sequence[str],
    order_column: str,
    totals: Sequence[str],
) -> DataFrame:
    """Merge non-overlapping score ranges. A range's positives outrank all negatives in lower ranges."""
    preceding = (
        Window.partitionBy(*group_columns)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("negatives").over(preceding), lit(0)).cast(
        "double"
    )
    return (
        ranges.withColumn("wins", col("wins") + col("positives") * negatives_below)
        .groupBy(*group_columns)
        .agg(
            *(
                sum_or_zero(name).alias(name)
                for name in ("positives", "negatives", "wins", *totals)
            )
        )
    )


def roc_auc(
    scores: DataFrame,
    score: str,
    label: str,
    by: Sequence[str] = (),
    totals: Mapping[str, Column] | None = None,
    slicing: Callable[[DataFrame, Sequence[str], str], DataFrame] = slice_by_range,
) -> DataFrame:
    """Compute exact ``positives``, ``negatives`` and ``auc`` per group; ``auc`` is null if a class is missing.

    Tied scores are aggregated before the first shuffle, so a very common score causes no skew.
    Distinct scores are then ranked per slice in parallel, and only one row per slice reaches the
    group-level window. Rows with a null score are not counted. ``totals`` names additional values to
    sum per group in the same pass, which avoids scoring the rows a second time.
    """
    totals = totals or {}
    score_counts = scores.groupBy(*by, score).agg(
        *_class_counts(score, label),
        *(F.sum(value).alias(name) for name, value in totals.items()),
    )
    score_counts = slicing(score_counts, by, score).withColumn(
        "wins", _pair_count() / 2
    )
    slices = _merge_ranges(score_counts, [*by, "_slice"], score, list(totals))
    groups = _merge_ranges(slices, by, "_slice", list(totals))
    auc = try_divide("wins", _pair_count()).alias("auc")
    return groups.select(*by, "positives", "negatives", auc, *totals)


def auc_from_tallies(tallies: DataFrame) -> DataFrame:
    """Compute exact ``auc`` per ``group`` and ``round_no`` from the packed rows of ``tally_rounds``.

    The tallies are shuffled once, by slice. Each slice is then reduced to one row of three counts.
    """

    def merge_tallies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        merged = [
            (*key, *count_wins(row[-1] for row in slice_rows))
            for key, slice_rows in groupby(rows, lambda row: row[:-1])
        ]
        if merged:
            yield pa.record_batch(
                list(map(pa.array, zip(*merged))),
                [*keys, "positives", "negatives", "wins"],
            )

    keys = tallies.columns[:-1]
    schema = "group long, round_no long, slice long, positives long, negatives long, wins double"
    slices = (
        tallies.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(merge_tallies, schema)
    )
    rounds = _merge_ranges(slices, ["group", "round_no"], "slice", [])
    return rounds.select(
        "group",
        col("round_no").cast("int"),
        try_divide("wins", _pair_count()).alias("auc"),
    )


def bounded_auc(
    scores: DataFrame, score: str, label: str, by: Sequence[str], max_gap: float = 0.002
) -> DataFrame:
    """Compute ``auc_estimate`` per group, with guaranteed bounds ``auc_low`` and ``auc_high`` on the exact AUC.

    Tasks count the classes per score bucket, so shuffle size does not grow with the row count. Only
    pairs within the same bucket have an unknown order, and they account for the gap between the
    bounds. Groups whose scores are so concentrated that the gap exceeds ``max_gap`` fall back to exact AUC.
    """
    buckets = scores.groupBy(*by, magnitude_bucket(score).alias("_bucket")).agg(
        *_class_counts(score, label), (F.min(score) < F.max(score)).alias("mixed")
    )
    buckets = buckets.withColumns(
        {
            "wins": _pair_count() / 2,
            "undecided": when(col("mixed"), _pair_count()).otherwise(0.0),
        }
    )
    error_margin = col("undecided") / 2
    estimates = checkpoint(
        _merge_ranges(buckets, by, "_bucket", ["undecided"]).select(
            *by,
            "positives",
            "negatives",
            try_divide("wins", _pair_count()).alias("auc_estimate"),
            try_divide(col("wins") - error_margin, _pair_count()).alias("auc_low"),
            try_divide(col("wins") + error_margin, _pair_count()).alias("auc_high"),
        )
    )
    exceeds_max_gap = coalesce(col("auc_high") - col("auc_low") > max_gap, lit(False))
    if estimates.filter(exceeds_max_gap).isEmpty():
        return estimates
    group_key = struct(*by)
    fallback_scores = filter_by_keys(
        scores.withColumn("_group", group_key),
        estimates.filter(exceeds_max_gap).withColumn("_group", group_key),
        "_group",
    )
    exact_auc = roc_auc(fallback_scores, score, label, by).withColumns(
        {name: col("auc") for name in ("auc_estimate", "auc_low", "auc_high")}
    )
    return estimates.filter(~exceeds_max_gap).unionByName(exact_auc.drop("auc"))
