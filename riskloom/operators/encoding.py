"""Label encoding in two steps: fit a dictionary of categories, then apply it to any table."""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    from_json,
    length,
    lit,
    pmod,
    row_number,
    struct,
    try_element_at,
    when,
)

from riskloom.functions.columns import as_column
from riskloom.operators.ranking import rank_rows
from riskloom.operators.relational import collect_bounded, melt
from riskloom.schema import CLIENT_ID

UNKNOWN_CODE = -1

# Number of most frequent categories per column to inline in the query plan. Very long ones are skipped.
MAX_INLINE_CATEGORIES = 256
_MAX_INLINE_LENGTH = 4096
_SALT_BUCKETS = 1 << 16


def melt_categories(
    frame: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the given columns into one ``(column_name, category)`` row per non-null value."""
    melted_df = melt(frame, columns, keep, value="category", value_type="string")
    return melted_df.filter(col("category").isNotNull())


def count_categories(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``row_count`` per group, column and non-null category."""
    melted_df = melt_categories(frame, columns, by)
    return melted_df.groupBy(*by, "column_name", "category").agg(
        count("*").alias("row_count")
    )


def fit_dictionary(
    frame: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Assign each category its 0-based rank within its column, in code point order.

    Returns ``(column_name, category, row_count, code)``, with a dictionary per ``by`` group.
    """
    counts_df = count_categories(frame, columns, by)
    ranked_df = rank_rows(counts_df, ["category"], by=[*by, "column_name"], rank="code")
    return ranked_df.withColumn("code", (col("code") - 1).cast("int"))


def encode(
    frame: DataFrame,
    dictionary_df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (CLIENT_ID,),
    inline_categories: int = MAX_INLINE_CATEGORIES,
) -> DataFrame:
    """Replace string columns with their codes, keeping column order. Null and unseen values become -1.

    The most frequent categories are looked up in an inline map, which needs no shuffle and fully
    covers typical columns. Only columns with categories that were not inlined are joined to the
    dictionary. The join key of already resolved rows is salted by row id, so neither a dominant
    category nor nulls cause skew.
    """
    inline_codes, join_columns = _collect_inline_codes(
        dictionary_df, columns, inline_categories
    )
    code_exprs = {name: _inline_code(name, inline_codes[name]) for name in columns}
    temp_cols = {
        name: f"_rare_code_{index}" for index, name in enumerate(sorted(join_columns))
    }
    for name, temp_col in temp_cols.items():
        frame = _join_rare_codes(
            frame, dictionary_df, name, code_exprs[name], id_columns, temp_col
        )
        code_exprs[name] = coalesce(code_exprs[name], temp_col)
    unknown_code = lit(UNKNOWN_CODE)
    encoded_cols = {
        name: coalesce(code, unknown_code) for name, code in code_exprs.items()
    }
    return frame.withColumns(encoded_cols).drop(*temp_cols.values())


def _collect_inline_codes(
    dictionary_df: DataFrame, columns: Sequence[str], limit: int
) -> tuple[dict[str, dict[str, int]], set[str]]:
    """Return the codes to inline per column, and the columns that need a join for their other categories."""
    short_category = when(length("category") <= _MAX_INLINE_LENGTH, col("category"))
    # Spark applies a row_number limit inside each task before the shuffle.
    frequency_rank = row_number().over(
        Window.partitionBy("column_name").orderBy(desc("row_count"), "code")
    )
    top_categories_df = (
        dictionary_df.filter(col("column_name").isin(list(columns)))
        .select(
            "column_name",
            short_category.alias("text"),
            "code",
            frequency_rank.alias("place"),
        )
        .filter(col("place") <= limit + 1)
    )
    entries = collect_bounded(
        top_categories_df, (limit + 1) * len(columns), "the most frequent categories"
    )
    inline_codes = defaultdict(dict)
    join_columns = set()
    for entry in entries.sort_by("place").to_pylist():
        if entry["place"] > limit or entry["text"] is None:
            join_columns.add(entry["column_name"])
        else:
            inline_codes[entry["column_name"]][entry["text"]] = entry["code"]
    return inline_codes, join_columns


def _inline_code(column_name: str, codes: dict[str, int]) -> Column:
    return try_element_at(
        from_json(lit(json.dumps(codes)), "map<string,int>"), as_column(column_name)
    )


def _join_rare_codes(
    frame: DataFrame,
    dictionary_df: DataFrame,
    column_name: str,
    inline_code: Column,
    id_columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    lookup_df = dictionary_df.filter(col("column_name") == column_name).select(
        struct(col("category").alias("text"), lit(-1).alias("salt")).alias("_entry"),
        col("code").alias(output_col),
    )
    is_resolved = inline_code.isNotNull() | as_column(column_name).isNull()
    salt = when(is_resolved, pmod(F.hash(*id_columns), lit(_SALT_BUCKETS))).otherwise(
        -1
    )
    join_key = struct(as_column(column_name).alias("text"), salt.alias("salt"))
    return frame.join(lookup_df, join_key == col("_entry"), "left").drop("_entry")
