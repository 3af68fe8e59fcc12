"""Infer column types from all raw text values and report the counts behind each inferred type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    expr,
    get,
    posexplode,
    split,
    when,
)

from riskloom.functions.columns import as_column, literal_array
from riskloom.functions.csv_text import (
    FIELD_KINDS,
    infer_field_kind,
    infer_field_kind_code,
)
from riskloom.operators.relational import create_literal_df


def infer_types(fields_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Add the ``<kind>_fields`` counts and the ``inferred_type`` to each row of ``columns_df``.

    Both inputs have ``column_name``, and ``fields_df`` has each field's raw ``text``. The type is
    string if any field is non-numeric text, bigint if every field is an integer, and double otherwise.
    """
    kinds_df = fields_df.select(
        "column_name", infer_field_kind(col("text")).alias("kind")
    )
    counts_df = kinds_df.groupBy("column_name").agg(
        *(count_if(col("kind") == kind).alias(f"{kind}_fields") for kind in FIELD_KINDS)
    )
    return _with_inferred_types(columns_df, counts_df)


def infer_table_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer types for a wide table of string columns, using the same rules as ``infer_types``.

    Rows are pre-aggregated by their pattern of field kinds, so only distinct patterns are exploded.
    """
    pattern = concat(*(infer_field_kind_code(as_column(name)) for name in columns))
    patterns_df = df.select(pattern.alias("pattern")).groupBy("pattern").count()
    kinds_df = patterns_df.select(
        "count", posexplode(split("pattern", "")).alias("position", "kind")
    )
    by_column = kinds_df.groupBy(
        get(literal_array(columns), "position").alias("column_name")
    )
    count_exprs = (
        F.sum(when(col("kind") == kind[0], col("count"))).alias(f"{kind}_fields")
        for kind in FIELD_KINDS
    )
    return _with_inferred_types(
        create_literal_df(df.sparkSession, zip(columns), "column_name string"),
        by_column.agg(*count_exprs),
    )


def _with_inferred_types(columns_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    only_integers = expr("integer_fields > 0 AND missing_fields + decimal_fields = 0")
    inferred_type = when(col("text_fields") > 0, "string").when(only_integers, "bigint")
    return (
        columns_df.join(counts_df, "column_name", "left")
        .fillna(0, [f"{kind}_fields" for kind in FIELD_KINDS])
        .withColumn("inferred_type", inferred_type.otherwise("double"))
    )
