"""Batch and streaming readers for the typed Parquet tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.schema import APPLICATION_TABLES, SCHEMAS
from riskloom.sources.storage import join_path, exists


def table_path(folder: str, name: str) -> str:
    """Return the path to ``<name>.parquet``, which may be a single Parquet file or a folder."""
    return join_path(folder, f"{name}.parquet")


def _resolve_table_path(spark: SparkSession, folder: str, name: str) -> str:
    path = table_path(folder, name)
    if not exists(spark, path):
        raise FileNotFoundError(f"Table {name} is absent: there is nothing at {path}")
    return path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared types.

    The schemas of the two application tables evolve, so all their stored columns are kept, including
    undeclared ones. Other tables use only their declared schema, which avoids schema inference.
    """
    path = _resolve_table_path(spark, folder, name)
    if name not in APPLICATION_TABLES:
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    df = spark.read.parquet(path)
    declared_types = {field.name: field.dataType for field in SCHEMAS[name]}
    casts = {
        field.name: col(field.name).cast(declared_types[field.name])
        for field in df.schema
        if declared_types.get(field.name, field.dataType) != field.dataType
    }
    return df.withColumns(casts) if casts else df


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream: files added to it later arrive as new micro-batches."""
    _resolve_table_path(spark, folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(join_path(folder, f"{{{name}.parquet}}"))


class Tables:
    """Lazily loaded tables from a data folder, accessed by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = read_table(self.spark, self.folder, name)
        return self._opened[name]

    def require(self, *names: str) -> None:
        for name in names:
            _resolve_table_path(self.spark, self.folder, name)

    def replace(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the named tables overridden by the given DataFrames."""
        tables = Tables(self.spark, self.folder)
        tables._opened = self._opened | overrides
        return tables
