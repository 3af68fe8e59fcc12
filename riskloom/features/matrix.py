"""The feature matrix: one all-numeric row per application, used as model input."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.features.application import union_applications, with_application_features
from riskloom.features.history import build_history_features
from riskloom.operators.encoding import encode, fit_dictionary
from riskloom.operators.relational import (
    join_rollups,
    select_existing,
    get_common_columns,
    union_tagged,
)
from riskloom.schema import CLIENT_ID, LABEL, get_string_columns
from riskloom.session import run_concurrently
from riskloom.sources.storage import checkpoint
from riskloom.sources.tables import Tables


class Matrices(NamedTuple):
    """The train and test feature matrices, and the category dictionary used to encode train."""

    train: DataFrame
    test: DataFrame
    dictionary: DataFrame

    @property
    def features(self) -> list[str]:
        """The feature columns common to both matrices, in train column order."""
        return get_common_columns(self.train, self.test, besides=(CLIENT_ID, LABEL))

    def aligned(self) -> "Matrices":
        """Project both matrices to the id, the label and their common features."""
        columns = [CLIENT_ID, LABEL, *self.features]
        return self._replace(
            train=select_existing(self.train, columns),
            test=select_existing(self.test, columns),
        )

    def stacked(self) -> DataFrame:
        """Union both matrices, tagging each row with its ``split``."""
        return union_tagged("split", {"train": self.train, "test": self.test})


def feature_names(matrix: DataFrame) -> list[str]:
    return [name for name in matrix.columns if name not in ("split", CLIENT_ID, LABEL)]


def with_all_features(applications: DataFrame, tables: Tables) -> DataFrame:
    """Append the application and history features without encoding strings. Ids must be unique."""
    return _with_features(applications, build_history_features(applications, tables))


def _with_features(applications: DataFrame, history: DataFrame) -> DataFrame:
    # Derive the application features after the join so they share its projection of the wide row.
    joined_df = join_rollups(applications, CLIENT_ID, history)
    features_df = with_application_features(joined_df)
    derived_columns = features_df.columns[len(joined_df.columns) :]
    return select_existing(
        features_df, [*applications.columns, *derived_columns, *history.columns[1:]]
    )


def train_matrix(tables: Tables) -> DataFrame:
    """Build only the train matrix, for jobs that don't need the test applications."""
    applications = tables["application_train"]
    string_columns = get_string_columns(applications.schema)
    features_df, dictionary = run_concurrently(
        tables.spark,
        lambda: with_all_features(applications, tables),
        lambda: fit_dictionary(applications, string_columns),
    )
    return encode(features_df, dictionary, string_columns)


def build_matrices(tables: Tables, shared_codes: bool = False) -> Matrices:
    """Build the train and test matrices in one pass over the history tables.

    By default each split is encoded independently, so a category can get different codes in train
    and test. With ``shared_codes`` the test split uses the train dictionary instead, so its codes
    match those the model was trained on.
    """
    applications = union_applications(tables)
    string_columns = get_string_columns(applications.drop("split").schema)
    history, dictionaries = run_concurrently(
        tables.spark,
        lambda: checkpoint(build_history_features(applications, tables)),
        lambda: fit_dictionary(applications, string_columns, by=["split"]),
    )

    def get_dictionary(split: str) -> DataFrame:
        return dictionaries.filter(col("split") == split).drop("split")

    def build_matrix(split: str) -> DataFrame:
        features_df = _with_features(tables[f"application_{split}"], history)
        dictionary = get_dictionary("train" if shared_codes else split)
        return encode(features_df, dictionary, get_string_columns(features_df.schema))

    train, test = run_concurrently(
        tables.spark, lambda: build_matrix("train"), lambda: build_matrix("test")
    )
    return Matrices(train, test, get_dictionary("train"))
