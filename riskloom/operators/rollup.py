"""Named aggregates per key, computed directly or from mergeable partial results.

Every aggregate here is algebraic: each task pre-aggregates its rows and shuffles one small row per
key, so even a hot key holding a third of the table causes no skew.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, try_divide, when

from riskloom.functions.columns import ColumnOrName, as_column


class Measure(NamedTuple):
    """A ``count``, ``sum``, ``mean``, ``min`` or ``max`` aggregate over a column's non-null values."""

    statistic: str
    value: ColumnOrName


def count(value: ColumnOrName) -> Measure:
    """Count non-null values."""
    return Measure("count", value)


def size() -> Measure:
    """Count all rows, including those with nulls."""
    return count(lit(1))


def count_equal(value: ColumnOrName, match_value: object) -> Measure:
    """Count the rows where ``value`` equals ``match_value``."""
    return count(when(as_column(value) == match_value, 1))


def fraction_equal(value: ColumnOrName, match_value: object) -> Measure:
    """Compute the fraction of rows where ``value`` equals ``match_value``. The denominator includes nulls."""
    return mean(as_column(value).eqNullSafe(match_value).cast("int"))


def total(value: ColumnOrName) -> Measure:
    """Sum the values, giving 0 instead of null for a key with no non-null values."""
    return Measure("sum", value)


def mean(value: ColumnOrName) -> Measure:
    return Measure("mean", value)


def minimum(value: ColumnOrName) -> Measure:
    return Measure("min", value)


def maximum(value: ColumnOrName) -> Measure:
    return Measure("max", value)


def sum_or_zero(value: ColumnOrName) -> Column:
    return coalesce(F.sum(value), lit(0))


_AGGREGATES = {
    "count": F.count,
    "sum": sum_or_zero,
    "mean": avg,
    "min": F.min,
    "max": F.max,
}
_MERGES = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}


def build_agg_exprs(measures: Mapping[str, Measure]) -> list[Column]:
    return [
        _AGGREGATES[measure.statistic](measure.value).alias(name)
        for name, measure in measures.items()
    ]


def rollup(frame: DataFrame, key: str, measures: Mapping[str, Measure]) -> DataFrame:
    """Aggregate the named measures per non-null key. Supports batch and streaming DataFrames."""
    return (
        frame.filter(col(key).isNotNull()).groupBy(key).agg(*build_agg_exprs(measures))
    )


def to_partial_measures(measures: Mapping[str, Measure]) -> dict[str, Measure]:
    """Convert measures to a form that can be merged incrementally, splitting each mean into a sum and count."""
    partial_measures = {}
    for name, measure in measures.items():
        if measure.statistic == "mean":
            partial_measures[f"{name}_sum"] = total(measure.value)
            partial_measures[f"{name}_count"] = count(measure.value)
        else:
            partial_measures[name] = measure
    return partial_measures


def merge_rollups(
    partials_df: DataFrame, key: str, measures: Mapping[str, Measure]
) -> DataFrame:
    """Merge partial roll-ups built with ``to_partial_measures`` into one row per key."""
    merge_exprs = (
        _MERGES[measure.statistic](name).alias(name)
        for name, measure in to_partial_measures(measures).items()
    )
    return partials_df.groupBy(key).agg(*merge_exprs)


def finalize_rollup(
    partial_df: DataFrame, key: str, measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute the final measures from a partial roll-up built with ``to_partial_measures``."""
    final_exprs = (
        (
            try_divide(f"{name}_sum", f"{name}_count").alias(name)
            if measure.statistic == "mean"
            else name
        )
        for name, measure in measures.items()
    )
    return partial_df.select(key, *final_exprs)
