"""Storage helpers for the cluster's shared folder, checkpoints and output tables.

Paths go through the Hadoop FileSystem API, so local folders, HDFS and object stores all work.
This module never deletes data. Overwrites are staged in a sibling ``_staging`` folder and swapped
in once complete; the previous version is archived in ``_replaced``.
"""

import json
import tempfile
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
REPLACED_FOLDER = "_replaced"
STAGING_FOLDER = "_staging"
_SUCCESS_MARKER = "_SUCCESS"
_OUTPUT_FILE_PREFIXES = (
    "part-",
    ".part-",
    _SUCCESS_MARKER,
    f".{_SUCCESS_MARKER}",
    "_temporary",
)


def join_path(folder: str, *names: str) -> str:
    """Join path segments with forward slashes, which URIs use on every platform."""
    return "/".join([str(folder).rstrip("/"), *names])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can read and write"
            )
        folder = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def generate_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, for use when no output path is specified."""
    return join_path(get_shared_folder(spark), f"{purpose}-{uuid.uuid4().hex}")


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the table at this path has a ``_SUCCESS`` marker."""
    return exists(spark, join_path(path, _SUCCESS_MARKER))


def write_table(
    frame: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: Any,
) -> None:
    """Write a table, replacing any existing or partially written table at the path.

    The existing table stays readable at its path until the new one is complete.
    """
    spark = frame.sparkSession
    writer = (
        frame.write.format(file_format)
        .partitionBy(list(partition_by))
        .options(**options)
    )
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    if not exists(spark, path):
        writer.save(str(path))
        return
    expected_prefixes = (
        *_OUTPUT_FILE_PREFIXES,
        *(f"{column}=" for column in partition_by),
    )
    unexpected_entries = [
        name
        for name in list_folder(spark, path)
        if not name.startswith(expected_prefixes)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]}, so it is not an earlier output table"
        )
    staging_path = _generate_sibling_path(spark, path, STAGING_FOLDER)
    writer.save(staging_path)
    move(spark, path, _generate_sibling_path(spark, path, REPLACED_FOLDER))
    move(spark, staging_path, path)


def store_table(frame: DataFrame, path: str, **options: Any) -> DataFrame:
    """Write a DataFrame as Parquet and read it back, which also truncates its lineage."""
    write_table(frame, path, **options)
    return frame.sparkSession.read.schema(frame.schema).parquet(str(path))


def materialize(frame: DataFrame, purpose: str, **options: Any) -> DataFrame:
    """Materialize as Parquet, which unlike ``checkpoint`` gives readers column pruning and size statistics."""
    return store_table(
        frame, generate_temp_path(frame.sparkSession, purpose), **options
    )


def _generate_sibling_path(spark: SparkSession, path: str, folder: str) -> str:
    """Return a unique path for a table version, inside the given sibling folder of the table."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    version_suffix = (
        f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    )
    parent = file_system.makeQualified(hadoop_path).getParent().toString()
    return join_path(parent, folder, f"{hadoop_path.getName()}-{version_suffix}")


def move(spark: SparkSession, path: str, new_path: str) -> None:
    file_system, source = _resolve_hadoop_path(spark, path)
    _, destination = _resolve_hadoop_path(spark, new_path)
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(source, destination):
        raise OSError(f"Could not move {path} to {new_path}")


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, such as settings, without starting a Spark job."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
