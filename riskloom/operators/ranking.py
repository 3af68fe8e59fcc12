"""Exact distributed ranking, without shuffling a whole group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    lit,
    log,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from riskloom.functions.columns import ColumnOrName, as_column, round_half_even
from riskloom.operators.relational import broadcast_if_small
from riskloom.sources.storage import checkpoint

# Compare doubles at 9 decimals so that floating-point error from summation order does not change ranks.
RANK_DECIMALS = 9

_LOG_LOWER_BOUND = -750.0


def rank_key(value: ColumnOrName) -> Column:
    return round_half_even(value, RANK_DECIMALS)


def magnitude_bucket(value: ColumnOrName, relative_width: float = 0.001) -> Column:
    """Return a log-scale bucket number that is non-decreasing in ``value``."""
    value = as_column(value)
    bucket = floor((log(F.abs(value)) - _LOG_LOWER_BOUND) / relative_width)
    return when(value > 0, bucket).when(value < 0, -bucket).otherwise(0)


def slice_by_range(frame: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Add ``_slice`` by range-partitioning each group's distinct values into ascending, balanced slices.

    Cumulative sums can then be computed within slices in parallel and combined across the few
    slices. Boundaries are sampled from the data, so this works even for tightly clustered values.
    """
    return frame.repartitionByRange(*by, value).withColumn(
        "_slice", spark_partition_id()
    )


def slice_by_magnitude(frame: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Like ``slice_by_range``, but with fixed boundaries to avoid a shuffle. Only for quantised values.

    Model margins qualify because leaf values are rounded, which bounds the distinct values per slice.
    """
    return frame.withColumn("_slice", magnitude_bucket(value))


def rank_rows(
    frame: DataFrame,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
    rank: str = "rank_no",
) -> DataFrame:
    """Number the rows of each group from 1, like ``row_number`` but for groups of any size.

    Rows are range-partitioned evenly, regardless of group boundaries. Each task numbers its own
    partition, and a window over the partition sizes alone gives the offsets. The partitions are
    checkpointed between these steps, so a retried task sees the same rows. ``order_by`` must be
    unique within each group.
    """
    sort_keys = [*by, *order_by]
    partitioned_df = checkpoint(
        frame.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                # Wrap the group key in a struct to make the join null-safe.
                "_group": struct(lit(0), *by),
                "_slice": spark_partition_id(),
                "_position": monotonically_increasing_id(),
            }
        )
    )
    sizes_df = partitioned_df.groupBy("_group", "_slice").agg(
        count("*").alias("rows"), F.max("_position").alias("last_position")
    )
    cumulative_rows = F.sum("rows").over(Window.partitionBy("_group").orderBy("_slice"))
    offsets_df = sizes_df.select(
        "_group", "_slice", (cumulative_rows - col("last_position")).alias("_offset")
    )
    joined_df = partitioned_df.join(
        broadcast_if_small(offsets_df), ["_group", "_slice"]
    )
    return joined_df.withColumn(rank, col("_position") + col("_offset")).drop(
        "_group", "_slice", "_position", "_offset"
    )


def summary_window(*by: str) -> WindowSpec:
    """Return a window for a summary whose size does not grow with the data, such as one row per band."""
    return Window.partitionBy(*by)


def rank_summary(
    summary_df: DataFrame, order_by: Sequence[ColumnOrName], by: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_no`` to a table whose size is bounded by the schema, such as one row per column."""
    window = summary_window(*by).orderBy(*order_by)
    return summary_df.withColumn("rank_no", row_number().over(window))
