"""Jobs that load the source tables from CSV exports into typed Parquet."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.operators.profiling import count_missing, summarise_values
from riskloom.operators.relational import union_tagged
from riskloom.schema import SCHEMAS
from riskloom.session import run_concurrently
from riskloom.sources.csv_tables import find_csv_sources, read_csv
from riskloom.sources.storage import store_table
from riskloom.sources.tables import table_path


def load_dataset(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Convert the eight source CSV files into Parquet tables for downstream jobs.

    CSV is parsed only once; downstream jobs get column pruning and predicate pushdown from Parquet.
    Returns one row per loaded column with its position, type and missing value count, and its
    table's row and column counts.
    """
    sources = find_csv_sources(spark, source_dir)

    def load_and_profile(name: str) -> DataFrame:
        typed_df = read_csv(spark, sources[name], SCHEMAS[name], quoted_line_breaks)
        stored_df = store_table(typed_df, table_path(output_dir, name))
        return count_missing(stored_df).withColumn(
            "column_count", lit(len(stored_df.columns))
        )

    profiles = run_concurrently(
        spark, *(partial(load_and_profile, name) for name in sources)
    )
    return union_tagged("table_name", dict(zip(sources, profiles))).select(
        "table_name",
        "column_name",
        "column_no",
        "data_type",
        "row_count",
        "column_count",
        "missing_count",
    )


def load_inferred_dataset(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Load CSV exports like ``load_dataset``, but infer each column's type from all of its values.

    Returns one row per written column with its inferred type and a summary of its values.
    """
    sources = find_csv_sources(spark, source_dir)

    def load_and_profile(name: str) -> DataFrame:
        typed_df = read_csv(spark, sources[name], quoted_line_breaks=quoted_line_breaks)
        return summarise_values(store_table(typed_df, table_path(output_dir, name)))

    profiles = run_concurrently(
        spark, *(partial(load_and_profile, name) for name in sources)
    )
    return union_tagged("table_name", dict(zip(sources, profiles))).withColumnRenamed(
        "data_type", "inferred_type"
    )
