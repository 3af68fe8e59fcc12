"""Exact distances between the distributions of the same columns in two tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, try_divide, when

from riskloom.functions.columns import clip
from riskloom.operators.profiling import count_missing
from riskloom.operators.ranking import slice_by_range, summary_window
from riskloom.operators.relational import broadcast_if_small, melt, union_tagged
from riskloom.schema import get_string_columns


def compute_column_drift(
    train_df: DataFrame, test_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``(column_name, column_kind, train_values, test_values, distance)``, ignoring nulls.

    Numeric columns use the Kolmogorov-Smirnov distance and string columns use the total variation
    distance. Both range from 0 for identical distributions to 1 for disjoint ones.
    """
    string_columns = [
        name for name in get_string_columns(train_df.schema) if name in columns
    ]
    numeric_columns = [name for name in columns if name not in string_columns]
    totals_df = broadcast_if_small(
        _count_non_null(train_df, columns, "train_values").join(
            _count_non_null(test_df, columns, "test_values"), "column_name"
        )
    )
    combined_df = union_tagged("_table", {"train": train_df, "test": test_df})
    total_variation_df = (
        _compute_frequency_diffs(combined_df, string_columns, "string", totals_df)
        .groupBy("column_name")
        .agg((F.sum(F.abs("gap")) / 2).alias("distance"))
    )
    distances_df = _max_cumulative_diff(
        _compute_frequency_diffs(combined_df, numeric_columns, "double", totals_df)
    ).union(total_variation_df)
    column_kind = when(col("column_name").isin(string_columns), "text").otherwise(
        "numeric"
    )
    return distances_df.join(totals_df, "column_name").select(
        "column_name",
        column_kind.alias("column_kind"),
        "train_values",
        "test_values",
        clip("distance", upper=1.0).alias("distance"),
    )


def _count_non_null(
    frame: DataFrame, columns: Sequence[str], output_col: str
) -> DataFrame:
    non_null_count = col("row_count") - col("missing_count")
    return count_missing(frame, columns).select(
        "column_name", non_null_count.alias(output_col)
    )


def _compute_frequency_diffs(
    combined_df: DataFrame,
    columns: Sequence[str],
    value_type: str,
    totals_df: DataFrame,
) -> DataFrame:
    """Compute the train minus test relative frequency for each column and distinct value.

    Each column also gets a placeholder row with a null ``gap``, so columns with no values are still reported.
    """
    counts_df = (
        melt(combined_df, columns, ["_table"], value_type=value_type)
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(
            *(
                count_if(col("_table") == table).alias(table)
                for table in ("train", "test")
            )
        )
    )
    frequency_diff = try_divide("train", "train_values") - try_divide(
        "test", "test_values"
    )
    placeholder_df = totals_df.select("column_name").filter(
        col("column_name").isin(list(columns))
    )
    return (
        counts_df.join(totals_df, "column_name")
        .select("column_name", "value", frequency_diff.alias("gap"))
        .unionByName(placeholder_df, allowMissingColumns=True)
    )


def _max_cumulative_diff(diffs_df: DataFrame) -> DataFrame:
    """Return the maximum absolute cumulative frequency difference per column, in value order.

    Cumulative sums are computed in parallel within range slices. Each slice is reduced to its total
    and the min and max of its cumulative sum, which are then offset by the preceding slices' totals.
    """
    slice_window = Window.partitionBy("column_name", "_slice").orderBy("value")
    slice_stats_df = (
        slice_by_range(diffs_df, ["column_name"], "value")
        .withColumn(
            "running",
            F.sum("gap").over(slice_window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("column_name", "_slice")
        .agg(
            F.sum("gap").alias("total"),
            F.min("running").alias("low"),
            F.max("running").alias("high"),
        )
    )
    offset = F.sum("total").over(summary_window("column_name").orderBy("_slice")) - col(
        "total"
    )
    max_diff = greatest(F.abs(offset + col("low")), F.abs(offset + col("high")))
    return (
        slice_stats_df.withColumn("widest", max_diff)
        .groupBy("column_name")
        .agg(F.max("widest").alias("distance"))
    )
