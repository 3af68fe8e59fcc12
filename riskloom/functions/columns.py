"""Row-level expressions. All use built-in Spark functions, so they support code generation.

Missing values are null. Predicates treat null as false, and arithmetic propagates null.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, mul

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    from_json,
    least,
    lit,
    rint,
    sqrt,
    try_divide,
    when,
)

from riskloom.schema import DAY_SENTINEL

ColumnOrName = Column | str

DAYS_PER_YEAR = 365


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    return col(quoted(value)) if isinstance(value, str) else value


def typed_array(names: Iterable[str], element_type: str) -> Column:
    """Combine the named columns into an array of ``element_type``, preserving nulls."""
    elements_sql = ", ".join(
        f"CAST({quoted(name)} AS {element_type})" for name in names
    )
    return expr(f"CAST(array({elements_sql}) AS ARRAY<{element_type}>)")


def double_array(names: Iterable[str]) -> Column:
    return typed_array(names, "double")


def literal_array(values: Iterable, element_type: str = "string") -> Column:
    """Build an array literal, sent to the JVM in one call; ``lit`` makes several calls per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def smoothed_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / (denominator + 1)``, which is defined for a denominator of 0 and null for -1."""
    return try_divide(as_column(numerator), as_column(denominator) + 1)


def is_sentinel(days: ColumnOrName) -> Column:
    """Check whether a day count is the "not applicable" sentinel. Never returns null."""
    return as_column(days).eqNullSafe(DAY_SENTINEL)


def sentinel_to_null(days: ColumnOrName) -> Column:
    return when(~is_sentinel(days), as_column(days))


def days_to_years(days: ColumnOrName) -> Column:
    """Convert a negative day offset to elapsed years."""
    return -as_column(days) / DAYS_PER_YEAR


def clip(
    value: ColumnOrName, lower: float | None = None, upper: float | None = None
) -> Column:
    """Clip values to the given bounds. Unlike ``greatest`` and ``least``, this preserves nulls."""
    value = clipped = as_column(value)
    if upper is not None:
        clipped = when(value > upper, upper).otherwise(clipped)
    if lower is not None:
        clipped = when(value < lower, lower).otherwise(clipped)
    return clipped


def round_half_even(value: ColumnOrName, decimals: int) -> Column:
    """Round in double arithmetic: scale, round half to even, scale back."""
    scale = float(10**decimals)
    return rint(as_column(value) * scale) / scale


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is 0."""
    return try_divide(as_column(numerator) * 100.0, as_column(denominator))


def sigmoid(margin: ColumnOrName) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + exp(-as_column(margin)))


def row_sum(names: Sequence[str]) -> Column:
    """Sum across columns, treating null as 0. Returns 0 if no columns are given."""
    return expr(" + ".join(["0", *(f"coalesce({quoted(name)}, 0)" for name in names)]))


def row_count(names: Sequence[str]) -> Column:
    """Count the non-null values across columns."""
    return expr(
        " + ".join(["0", *(f"int({quoted(name)} IS NOT NULL)" for name in names)])
    )


def row_mean(names: Sequence[str]) -> Column:
    """Return the row-wise mean of the non-null values, or null if there are none."""
    return try_divide(row_sum(names), row_count(names))


def row_std(names: Sequence[str]) -> Column:
    """Return the row-wise sample standard deviation of the non-null values, or null with fewer than two.

    It is computed from the pairwise differences, so equal values give exactly 0.
    """
    columns = [as_column(name) for name in names]
    diffs = [
        left - right for index, left in enumerate(columns) for right in columns[:index]
    ]
    sum_of_squares = reduce(
        add, (coalesce(diff * diff, lit(0.0)) for diff in diffs), lit(0.0)
    )
    non_null_count = row_count(names)
    return sqrt(try_divide(sum_of_squares, non_null_count * (non_null_count - 1)))


def row_min(names: Sequence[str]) -> Column:
    """Return the row-wise minimum of the non-null values, or null if there are none."""
    return least(*map(as_column, names), lit(None))


def row_product(names: Sequence[str]) -> Column:
    """Return the row-wise product, or null if any value is null."""
    return reduce(mul, map(as_column, names))


@dataclass(frozen=True)
class Bands:
    """Labelled bins defined by ascending edges. Each bin is right-closed: ``(lower, upper]``."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]

    def __post_init__(self):
        if len(self.edges) != len(self.labels) + 1:
            raise ValueError("Bands need one more edge than labels")
        if any(low >= high for low, high in zip(self.edges, self.edges[1:])):
            raise ValueError("Band edges must ascend")


def assign_band(value: ColumnOrName, bands: Bands) -> Column:
    """Return the label of the band containing the value, or null if it is out of range."""
    value = as_column(value)
    label = when(value <= bands.edges[0], lit(None).cast("string"))
    for upper, name in zip(bands.edges[1:], bands.labels):
        label = label.when(value <= upper, name)
    return label
