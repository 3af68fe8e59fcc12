"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, crc32, lit, make_valid_utf8, struct, to_json

from riskloom.functions.columns import ColumnOrName, as_column

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: ColumnOrName) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(column).cast("string"), lit("")))


def select_id_and_text(
    df: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select only ``id``, sanitized ``text`` and ``extra_columns`` to avoid column name collisions."""
    return df.select(
        as_column(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
        *extra_columns
    )


def pack_columns(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct so they cannot collide with a job's intermediate columns."""
    return struct(*(as_column(name) for name in df.columns)).alias("row")


def lookup_rows_by_key(df: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Join each row of ``keys_df`` to one matching ``row`` of ``df`` on the struct ``key``.

    ``df`` is shuffled once, after map-side deduplication. This requires serializing the join key:
    with a struct key, the join would not reuse the partitioning from the deduplication step.
    """
    keyed_df = df.select(to_json(key).alias("key"), pack_columns(df))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    deduplicated_df = (
        keyed_df.withColumn("repeat", row_number).filter("repeat = 1").drop("repeat")
    )
    return deduplicated_df.join(keys_df.withColumn("key", to_json("key")), "key")


def id_hash_bucket(column: ColumnOrName, bucket_count: int) -> Column:
    """Return the CRC-32 of the id's decimal string modulo ``bucket_count``, so any tool can reproduce the split."""
    return crc32(as_column(column).cast("string").cast("binary")) % bucket_count
