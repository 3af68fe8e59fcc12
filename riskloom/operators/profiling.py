"""Data profiling: table shapes, missing values, frequencies and label rates per segment."""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    get,
    lit,
    posexplode,
    try_divide,
    when,
)

from riskloom.functions.columns import literal_array, quoted, round_half_even
from riskloom.operators.ranking import rank_rows, rank_summary, summary_window
from riskloom.operators.relational import (
    join_rollups,
    create_literal_df,
    melt,
    union_by_name,
    union_tagged,
)
from riskloom.schema import get_string_columns

HIGH_MISSING_PERCENT = 50
# Whole-stage codegen supports up to 100 aggregation buffer fields, and each column's statistics need four.
_COLUMNS_PER_AGGREGATE = 24


def get_table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``(table_name, row_count, column_count)`` for each table."""
    shapes = {
        name: table.agg(
            count("*").alias("row_count"), lit(len(table.columns)).alias("column_count")
        )
        for name, table in tables.items()
    }
    return union_tagged("table_name", shapes)


def count_missing(frame: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute ``(column_name, column_no, data_type, row_count, missing_count)`` in a single scan."""
    columns = frame.columns if columns is None else list(columns)
    dtypes = dict(frame.dtypes)
    non_null_counts_sql = ", ".join(f"count({quoted(name)})" for name in columns)
    totals_df = frame.selectExpr(
        "count(*) AS row_count", f"array({non_null_counts_sql}) AS present"
    )
    return totals_df.select(
        "row_count", posexplode("present").alias("position", "values")
    ).select(
        get(literal_array(columns), "position").alias("column_name"),
        (col("position") + 1).alias("column_no"),
        get(literal_array(dtypes[name] for name in columns), "position").alias(
            "data_type"
        ),
        "row_count",
        (col("row_count") - col("values")).alias("missing_count"),
    )


def _summarise_numeric_columns(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, min_value, max_value, mean_abs)``, aggregating before unpivoting."""
    schema = "column_name string, min_value double, max_value double, mean_abs double"
    summary_dfs = [create_literal_df(frame.sparkSession, [], schema)]
    for column_batch in batched(columns, _COLUMNS_PER_AGGREGATE):
        cast_exprs = (f"double({quoted(name)})" for name in column_batch)
        stats_sql = ", ".join(
            f"struct(min({expr}) AS min_value, max({expr}) AS max_value, avg(abs({expr})) AS mean_abs)"
            for expr in cast_exprs
        )
        stats_df = frame.selectExpr(f"array({stats_sql}) AS ranges").select(
            posexplode("ranges")
        )
        summary_dfs.append(
            stats_df.select(
                get(literal_array(column_batch), "pos").alias("column_name"), "col.*"
            )
        )
    return union_by_name(summary_dfs)


def summarise_values(frame: DataFrame) -> DataFrame:
    """Extend ``count_missing`` with numeric min, max and mean absolute value, and string distinct counts."""
    string_columns = get_string_columns(frame.schema)
    numeric_stats_df = _summarise_numeric_columns(
        frame, [name for name in frame.columns if name not in string_columns]
    )
    strings_by_column = melt(frame, string_columns, value_type="string").groupBy(
        "column_name"
    )
    cardinality_df = strings_by_column.agg(
        count_distinct("value").alias("distinct_texts")
    )
    default_cardinality = when(col("data_type") == "string", 0)
    summary_df = join_rollups(
        count_missing(frame), "column_name", numeric_stats_df, cardinality_df
    )
    return summary_df.withColumn(
        "distinct_texts", coalesce("distinct_texts", default_cardinality)
    )


def rank_missing(frame: DataFrame) -> DataFrame:
    """Rank columns that contain nulls by descending null count, flagging those more than half null."""
    missing_percent = round_half_even(col("missing_count") / col("row_count") * 100, 2)
    missing_df = (
        count_missing(frame)
        .filter(col("missing_count") > 0)
        .select(
            "column_name",
            "missing_count",
            missing_percent.alias("missing_percent"),
            (missing_percent > HIGH_MISSING_PERCENT).alias("high_missing"),
        )
    )
    return rank_summary(missing_df, [desc("missing_count"), "column_name"])


def rank_categories(
    categories_df: DataFrame, measure: str, by: Sequence[str]
) -> DataFrame:
    """Add ``rank_no`` by descending measure, breaking ties by ``category``. Scales to any cardinality."""
    ranked_df = rank_rows(categories_df, [desc(measure), "category"], by)
    return ranked_df.withColumn("rank_no", col("rank_no").cast("int"))


def default_rate_measures(label: str) -> list[Column]:
    """Return the ``clients``, ``defaults`` and ``default_rate`` aggregates for a 0/1 label."""
    return [
        count(label).alias("clients"),
        count_if(col(label) == 1).alias("defaults"),
        avg(label).alias("default_rate"),
    ]


def default_rate_by(
    frame: DataFrame,
    segment_expr: Column,
    segments: Sequence[str],
    label: str,
    segment_col: str = "band",
) -> DataFrame:
    """Compute the default rate for each of a fixed list of segments, along with the ``overall_rate``.

    Empty segments are included. Rows with a null segment count only toward the overall rate, which
    is derived from the same aggregation to avoid a second scan.
    """
    segments_df = create_literal_df(
        frame.sparkSession, zip(segments), f"{segment_col} string"
    )
    rates_df = (
        frame.select(segment_expr.alias(segment_col), label)
        .unionByName(segments_df, allowMissingColumns=True)
        .groupBy(segment_col)
        .agg(*default_rate_measures(label))
    )
    global_window = summary_window()
    overall_rate = try_divide(
        F.sum("defaults").over(global_window), F.sum("clients").over(global_window)
    )
    return (
        rates_df.withColumn("overall_rate", overall_rate)
        .filter(col(segment_col).isNotNull())
        .orderBy(array_position(literal_array(segments), col(segment_col)))
    )
