"""Helpers for reshaping, joining and filtering DataFrames, with size guards for collects and broadcasts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lit,
    max_by,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.functions.columns import ColumnOrName, literal_array, quoted, typed_array
from riskloom.sources.storage import checkpoint

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 << 20
MAX_PARTIAL_RESULTS = 4096
ROWS_PER_SALT_BUCKET = 200_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so that reading it launches no tasks."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a DataFrame as an Arrow table, raising ``ValueError`` if it exceeds ``max_rows``."""
    table = frame.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"Expected at most {max_rows} rows for {description}")
    return table


def is_small(materialised_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Check whether a materialised table is within the broadcast row and byte limits.

    Only the two totals are collected. Computing them scans the table, so it should be cheap to read.
    """
    row_sizes_df = materialised_df.select(
        octet_length(to_json(struct("*"))).alias("width")
    )
    row_count, total_bytes = (
        row_sizes_df.limit(max_rows + 1).agg(count("*"), F.sum("width")).first()
    )
    return row_count <= max_rows and (total_bytes or 0) <= MAX_BROADCAST_BYTES


def broadcast_if_small(
    frame: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough, otherwise leave it to a shuffle join.

    Either way it is checkpointed first, so it is computed only once for the size check and the join.
    """
    checkpointed_df = checkpoint(frame)
    return (
        broadcast(checkpointed_df)
        if is_small(checkpointed_df, max_rows)
        else checkpointed_df
    )


def limit_partitions(frame: DataFrame) -> DataFrame:
    """Coalesce to at most ``MAX_PARTIAL_RESULTS`` partitions.

    Use this when each task sends a large partial result, such as a sketch, to one final task. It
    bounds that task's input regardless of the table size.
    """
    return frame.coalesce(MAX_PARTIAL_RESULTS)


def ensure_min_partitions(scan_df: DataFrame) -> DataFrame:
    """Repartition a table scan to the default parallelism if it would use at most half the cores.

    Use this before expensive per-row work. A large table already has enough splits and is not shuffled.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism)
        if 2 * scan_df.rdd.getNumPartitions() <= parallelism
        else scan_df
    )


def select_existing(frame: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns in the order given, skipping any that do not exist."""
    existing_columns = set(frame.columns)
    return frame.selectExpr(
        *(quoted(name) for name in names if name in existing_columns)
    )


def get_common_columns(
    left_df: DataFrame, right_df: DataFrame, besides: Iterable[str] = ()
) -> list[str]:
    """Return the column names common to both DataFrames, excluding ``besides``, in ``left_df`` order."""
    candidate_columns = set(right_df.columns) - set(besides)
    return [name for name in left_df.columns if name in candidate_columns]


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def union_tagged(tag_col: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding a leading column that identifies each row's source."""
    return union_by_name(
        frame.select(lit(name).alias(tag_col), "*") for name, frame in frames.items()
    )


def melt(
    frame: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    name: str = "column_name",
    value: str = "value",
    value_type: str = "double",
) -> DataFrame:
    """Unpivot to one row per input row and column, so that one scan and one aggregation cover all columns.

    Explodes an array because ``DataFrame.unpivot`` would compile a projection per column in each task.
    """
    exploded_values = posexplode(typed_array(columns, value_type)).alias(
        "_position", value
    )
    id_columns = [quoted(column) for column in keep]
    return frame.select(*id_columns, exploded_values).select(
        *id_columns, get(literal_array(columns), "_position").alias(name), value
    )


def join_rollups(parents: DataFrame, key: str, *rollup_dfs: DataFrame) -> DataFrame:
    """Left-join tables that have one row per key onto their parent rows.

    Child rows must be pre-aggregated, so even a hot key contributes only one row to the join.
    Parents without children get nulls, and children without a parent are dropped.
    """
    return reduce(
        lambda acc, rollup_df: acc.join(rollup_df, key, "left"), rollup_dfs, parents
    )


def join_rollup_salted(
    rows: DataFrame,
    key: str,
    rollup_df: DataFrame,
    id_columns: Sequence[str],
    rows_per_share: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Like ``join_rollups``, but salts the join key to handle skew in ``rows``.

    A hot key's rows are hashed on ``id_columns`` into salt buckets sized by ``rows_per_share``, and its
    roll-up row is replicated once per bucket. Other keys have one bucket and are not replicated.
    """
    bucket_counts_df = rows.groupBy(key).agg(
        ceil(count("*") / rows_per_share).alias("_shares")
    )
    hot_keys_df = broadcast_if_small(bucket_counts_df.where(col("_shares") > 1))
    bucket_count = coalesce("_shares", lit(1))
    salted_df = join_rollups(rows, key, hot_keys_df).withColumn(
        "_shares", pmod(xxhash64(*id_columns), bucket_count)
    )
    replicated_df = join_rollups(rollup_df, key, hot_keys_df).withColumn(
        "_shares", explode(sequence(lit(0), bucket_count - 1))
    )
    return salted_df.join(replicated_df, [key, "_shares"], "left").drop("_shares")


def filter_by_keys(frame: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``, using a left semi join."""
    return frame.join(broadcast_if_small(keys_df.select(key)), key, "left_semi")


def top_k(frame: DataFrame, k: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the first ``k`` rows in the given order. Each task keeps only its local top ``k``."""
    return limit_partitions(frame).orderBy(*order_by).limit(k)


def get_latest_per_key(
    frame: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Nulls sort lowest.

    Uses an aggregate rather than a window: partial aggregation leaves one row per key per task before
    the shuffle, so hot keys do not cause skew. Also works on streaming DataFrames.
    """
    value_columns_sql = ", ".join(quoted(name) for name in frame.columns if name != key)
    latest_row = max_by(expr(f"struct({value_columns_sql})"), struct(*order_by))
    return frame.groupBy(key).agg(latest_row.alias("_winner")).select(key, "_winner.*")


def scalar_aggregate(frame: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery, usable in any other DataFrame."""
    return frame.agg(agg_expr).scalar()
