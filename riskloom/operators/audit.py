"""Referential integrity and grain checks. Rows are counted per key first, so a skewed key joins as one row."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)

from riskloom.functions.columns import quoted
from riskloom.operators.rollup import sum_or_zero

GRAIN_ROWS_PER_TASK = 500_000


def audit_foreign_key(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return one row of referential integrity metrics for a child table's foreign key.

    Both tables are unioned and grouped by key once, which yields every metric and is
    cheaper than a full outer join of two aggregations.
    """
    combined_keys = children.select(key, lit(True).alias("is_child")).union(
        parents.select(key, lit(False))
    )
    key_stats = combined_keys.groupBy(key).agg(
        count_if("is_child").alias("rows"),
        bool_or(~col("is_child")).alias("has_parent"),
    )
    child_count = col("rows")
    has_key = col(key).isNotNull()
    is_orphan = has_key & ~col("has_parent")
    return key_stats.agg(
        sum_or_zero(child_count).alias("row_count"),
        sum_or_zero(when(~has_key, child_count)).alias("null_key_rows"),
        count_if(has_key & (child_count > 0)).alias("distinct_keys"),
        sum_or_zero(when(is_orphan, child_count)).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        count_if(has_key & (child_count == 0)).alias("childless_parents"),
        coalesce(F.max(when(has_key, child_count)), lit(0)).alias("max_rows_per_key"),
    )


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the keys that have more than one row, with their ``row_count`` and distinct ``versions``.

    One version means exact duplicates; more than one means conflicting rows. Rows with a null in
    the key are ignored. The input is counted first, so it should be cheap to read.

    Nearly all rows are distinct, so map-side aggregation would hold a whole file split in memory for
    no benefit. Rows are first repartitioned, with the partition count sized to the row count, and
    salted by row hash to spread the versions of one key across partitions.
    """
    columns = list(map(quoted, df.columns))
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(df.count() / GRAIN_ROWS_PER_TASK))
    salted = df.dropna(subset=list(key_columns)).withColumn(
        "_share", pmod(xxhash64(*columns), lit(num_partitions))
    )
    version_counts = (
        salted.repartition(num_partitions, "_share", *key_columns)
        .groupBy("_share", *columns)
        .count()
    )
    return (
        version_counts.groupBy(*key_columns)
        .agg(F.sum("count").alias("row_count"), count("*").alias("versions"))
        .filter(col("row_count") > 1)
    )
