"""Merge-on-read upserts on plain Parquet: write only changed rows and read the latest row per key."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.operators.relational import (
    get_latest_per_key,
    filter_by_keys,
    select_existing,
)
from riskloom.operators.rollup import (
    Measure,
    merge_rollups,
    to_partial_measures,
    rollup,
)
from riskloom.sources.storage import (
    checkpoint,
    join_path,
    is_complete,
    list_folder,
    write_table,
)

_VERSION_COLUMN = "_version"
_VERSION_FOLDER_PATTERN = re.compile(r"(\d+)-(changes|snapshot)")
_MAX_PUSHDOWN_KEYS = 128


class KeyedTable:
    """A table with one row per key, stored as versioned changesets.

    Upsert cost scales with the number of changed rows rather than the table size. A full snapshot
    is written every ``snapshot_every`` upserts, which bounds the number of versions a reader must
    merge per key. Partially written folders are ignored and upserts are idempotent per version, so
    a writer can always be restarted. Concurrent writers are not supported.

    By default, the row with the highest version is kept for each key. For out-of-order data,
    ``newest_by`` lists ordering columns that take precedence over the version.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        newest_by: Sequence[str] = (),
        snapshot_every: int = 16,
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.newest_by = list(newest_by)
        self.snapshot_every = snapshot_every

    def has(self, version: int) -> bool:
        return is_complete(self.spark, self._folder(version, "changes"))

    def last_version(self) -> int | None:
        live_folders = self._live_folders()
        return live_folders[0][0] if live_folders else None

    def upsert(self, updates_df: DataFrame, version: int) -> None:
        """Upsert ``updates_df`` as the given version. The input must have one row per key."""
        if self.has(version):
            return
        live_folders = self._live_folders()
        if live_folders and version < live_folders[0][0]:
            raise ValueError(
                f"{self.path} is at version {live_folders[0][0]}; {version} comes too late"
            )
        versioned_df = updates_df.withColumn(_VERSION_COLUMN, lit(version).cast("long"))
        write_table(
            versioned_df.sortWithinPartitions(self.key),
            self._folder(version, "changes"),
        )
        if len(live_folders) >= self.snapshot_every:
            write_table(
                self._current_rows().sortWithinPartitions(self.key),
                self._folder(version, "snapshot"),
            )

    def accumulate(
        self, df: DataFrame, measures: Mapping[str, Measure], version: int
    ) -> None:
        """Aggregate raw rows and merge them into the table's partial aggregates.

        The stored aggregates are defined by ``to_partial_measures``. Earlier raw rows are not
        needed, and only the keys present in ``df`` are written.
        """
        if self.has(version):
            return
        updates_df = rollup(df, self.key, to_partial_measures(measures))
        if self.last_version() is not None:
            updates_df = checkpoint(updates_df)
            updates_df = merge_rollups(
                updates_df.unionByName(self.read(only=updates_df)), self.key, measures
            )
        self.upsert(updates_df, version)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, optionally filtered to the keys in ``only``.

        Files are sorted by key, so a small lookup reads one Parquet page per key per file. Larger
        lookups scan the table but deduplicate only the matching rows. ``only`` should be cheap to
        evaluate.
        """
        return self._current_rows(only).drop(_VERSION_COLUMN)

    def _current_rows(self, only: DataFrame | None = None) -> DataFrame:
        paths = [self._folder(*entry) for entry in self._live_folders()]
        if not paths:
            raise FileNotFoundError(f"Nothing has been written to {self.path} yet")
        stored_df = self.spark.read.parquet(*paths)
        df = stored_df if only is None else self._rows_of(stored_df, only)
        if len(paths) > 1:
            df = get_latest_per_key(df, self.key, [*self.newest_by, _VERSION_COLUMN])
        return select_existing(df, stored_df.columns)

    def _rows_of(self, stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        keys = keys_df.select(self.key).take(_MAX_PUSHDOWN_KEYS + 1)
        if len(keys) > _MAX_PUSHDOWN_KEYS:
            return filter_by_keys(stored_df, keys_df, self.key)
        # Equality predicates let Parquet skip pages per key; IN only skips pages outside its range.
        return stored_df.filter(
            reduce(or_, (col(self.key) == key for (key,) in keys), lit(False))
        )

    def _folder(self, version: int, kind: str) -> str:
        return join_path(self.path, f"{version:010d}-{kind}")

    def _live_folders(self) -> list[tuple[int, str]]:
        """List complete folders as ``(version, kind)``, newest first, through the latest snapshot."""
        matches = filter(
            None,
            map(_VERSION_FOLDER_PATTERN.fullmatch, list_folder(self.spark, self.path)),
        )
        live_folders = []
        for version, kind in sorted(
            ((int(match[1]), match[2]) for match in matches), reverse=True
        ):
            if is_complete(self.spark, self._folder(version, kind)):
                live_folders.append((version, kind))
                if kind == "snapshot":
                    break
        return live_folders
