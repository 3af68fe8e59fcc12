"""Storage for the run artifacts that training writes and prediction reads."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.trees import Model
from riskloom.session import run_concurrently
from riskloom.sources.models import load_model, build_model_table
from riskloom.sources.storage import (
    join_path,
    exists,
    is_complete,
    generate_temp_path,
    read_json,
    store_table,
    write_json,
)

_STATUS_FILE = "status.json"


class SavedModel(NamedTuple):
    name: str
    fold: int
    trees: Model
    features: Sequence[str]


class RunFolder:
    """An artifact store for named Parquet tables and small JSON documents under one path.

    Saving an existing artifact overwrites it. Nothing is cached, so every load reads from storage.
    If no path is given, a new folder under the session's shared folder is used.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or generate_temp_path(spark, "run")

    def path_of(self, artifact: str) -> str:
        return join_path(self.path, artifact)

    def has(self, artifact: str) -> bool:
        check_exists = exists if artifact.endswith(".json") else is_complete
        return check_exists(self.spark, self.path_of(artifact))

    def require(self, *artifacts: str) -> None:
        if missing := [artifact for artifact in artifacts if not self.has(artifact)]:
            raise FileNotFoundError(
                f"The run folder {self.path} lacks {', '.join(missing)}; run the training job first"
            )

    @contextmanager
    def rewriting(self) -> Iterator[None]:
        """Mark the run as unfinished until the block succeeds, as artifacts may be inconsistent."""
        self.save_json(_STATUS_FILE, {"finished": False})
        yield
        self.save_json(_STATUS_FILE, {"finished": True})

    def require_finished(self) -> None:
        if not self.load_json(_STATUS_FILE)["finished"]:
            raise RuntimeError(
                f"The run in {self.path} is unfinished; resume the training job first"
            )

    def save(self, artifact: str, df: DataFrame) -> DataFrame:
        """Write a table and return a DataFrame that reads from the saved files."""
        return store_table(df, self.path_of(artifact))

    def save_all(self, **dfs: DataFrame) -> dict[str, DataFrame]:
        """Write multiple tables concurrently."""
        write_actions = (
            partial(self.save, artifact, df) for artifact, df in dfs.items()
        )
        return dict(zip(dfs, run_concurrently(self.spark, *write_actions)))

    def load(self, artifact: str) -> DataFrame:
        self.require(artifact)
        return self.spark.read.parquet(self.path_of(artifact))

    def save_json(self, artifact: str, document: Any) -> None:
        write_json(self.spark, self.path_of(artifact), document)

    def load_json(self, artifact: str) -> Any:
        self.require(artifact)
        return read_json(self.spark, self.path_of(artifact))

    def load_json_if_whole(self, artifact: str) -> Any:
        """Load a JSON document, or return None if it is missing or invalid (e.g. a partial write)."""
        try:
            return self.load_json(artifact)
        except (FileNotFoundError, json.JSONDecodeError):
            return None

    def save_model(self, model: SavedModel, artifact: str = "model") -> None:
        """Save the trees as a model table, with JSON metadata listing the features in matrix order."""
        metadata = {
            "name": model.name,
            "fold": model.fold,
            "features": list(model.features),
        }
        self.save_json(f"{artifact}.json", metadata)
        self.save(
            artifact,
            build_model_table(self.spark, model.name, {model.fold: model.trees}),
        )

    def load_model(self, artifact: str = "model") -> SavedModel:
        self.require(artifact, f"{artifact}.json")
        metadata = self.load_json(f"{artifact}.json")
        trees = load_model(self.load(artifact), metadata["name"], metadata["fold"])
        return SavedModel(trees=trees, **metadata)
