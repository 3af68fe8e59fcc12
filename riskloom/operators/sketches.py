"""Approximate aggregates using mergeable sketches: a single scan, with shuffle size independent of row count."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    count,
    get,
    hll_sketch_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from riskloom.functions.columns import as_column
from riskloom.operators.relational import limit_partitions

# 2^14 registers give a standard error of 0.8% on a distinct count.
_REGISTER_BITS = 14
# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 5000


def build_key_sketches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the exact non-null count (``key_rows``) and a HyperLogLog ``sketch`` per ``key_column``."""
    key_aggs = (
        struct(
            lit(key).alias("key_column"),
            count(key).alias("key_rows"),
            hll_sketch_agg(key, _REGISTER_BITS).alias("sketch"),
        )
        for key in keys
    )
    return (
        limit_partitions(df)
        .agg(array(*key_aggs).alias("entries"))
        .select(inline("entries"))
    )


def approx_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate percentiles without interpolation, as ``(column_name, percentile_no, value_count, estimate)``."""
    quantiles = [percentile / 100 for percentile in percentiles]
    column_aggs = (
        struct(
            lit(name).alias("column_name"),
            count(as_column(name)).alias("value_count"),
            percentile_approx(as_column(name), quantiles, _PERCENTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for name in columns
    )
    return (
        limit_partitions(df)
        .agg(array(*column_aggs).alias("entries"))
        .select(inline("entries"))
        .select(
            "*", posexplode(lit(list(percentiles))).alias("position", "percentile_no")
        )
        .select(
            "column_name",
            "percentile_no",
            "value_count",
            get("estimates", "position").alias("estimate"),
        )
    )
