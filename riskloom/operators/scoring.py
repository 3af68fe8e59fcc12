"""Batch scoring with tree ensemble models.

Scoring is a projection: it needs no shuffle and reads only the features that the models split on.
It runs on Arrow batches because expressing thousands of trees as nested CASE expressions exceeds
Spark's code generation limits.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, explode, when

from riskloom.functions.arrays import rechunk_batches, to_matrix
from riskloom.functions.columns import (
    ColumnOrName,
    as_column,
    double_array,
    flag,
    sigmoid,
)
from riskloom.functions.tallies import TALLY_SCHEMA, tally_rounds
from riskloom.functions.trees import (
    Batch,
    Model,
    predict_leaf_values,
    predict_margins,
    get_split_features,
)
from riskloom.operators.ranking import rank_summary
from riskloom.operators.sampling import fold_by_id

DECISION_THRESHOLD = 0.5
_VALUES_PER_CHUNK = 1 << 23
_HISTOGRAMS_PER_BATCH = 128


def _to_batch(features: Sequence[str], rows: pa.Array) -> Batch:
    return dict(zip(features, to_matrix(rows, len(features))))


def predict_margin(model: Model) -> Column:
    """Predict each row's margin (log-odds) with a single model."""
    features = get_split_features([model])

    @arrow_udf("double")
    def margin_udf(rows: pa.Array) -> pa.Array:
        return pa.array(predict_margins(model, _to_batch(features, rows), len(rows)))

    return margin_udf(double_array(features))


def _split_by_fold(
    models: Mapping[int, Model],
    features: Sequence[str],
    folds: pa.Array,
    rows: pa.Array,
) -> Iterator[tuple[int, np.ndarray, Batch]]:
    """Split rows by fold, yielding ``(fold, row_indices, batch)`` for each fold."""
    matrix = to_matrix(rows, len(features))
    fold_ids = folds.to_numpy()
    for fold in np.unique(fold_ids).tolist():
        if fold not in models:
            raise LookupError(f"There is no model for fold {fold}")
        row_indices = np.flatnonzero(fold_ids == fold)
        yield fold, row_indices, dict(zip(features, matrix.take(row_indices, axis=1)))


def predict_oof_margin(models: Mapping[int, Model]) -> Column:
    """Predict each row's out-of-fold margin (log-odds) with the model that held out its fold."""
    features = get_split_features(models.values())

    @arrow_udf("double")
    def oof_margin_udf(folds: pa.Array, rows: pa.Array) -> pa.Array:
        margins = np.empty(len(rows))
        for fold, row_indices, batch in _split_by_fold(models, features, folds, rows):
            margins[row_indices] = predict_margins(
                models[fold], batch, len(row_indices)
            )
        return pa.array(margins)

    return oof_margin_udf("fold", double_array(features))


def predict_mean_score(models: Sequence[Model]) -> Column:
    """Return the unweighted mean of the models' predicted probabilities for each row."""
    features = get_split_features(models)

    @arrow_udf("double")
    def mean_score_udf(rows: pa.Array) -> pa.Array:
        batch = _to_batch(features, rows)
        margins = np.array(
            [predict_margins(model, batch, len(rows)) for model in models]
        )
        return pa.array(np.mean(1 / (1 + np.exp(-margins)), axis=0))

    return mean_score_udf(double_array(features))


def compute_staged_histograms(
    df: DataFrame, models: Mapping[int, Model], label: str
) -> DataFrame:
    """Compute margin histograms per ``fold`` and boosting round, encoded by ``tally_rounds``."""
    features = get_split_features(models.values())

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rechunk_batches(
            batches, max(1, _VALUES_PER_CHUNK // (len(features) + 1))
        ):
            for fold, row_indices, batch in _split_by_fold(
                models, features, chunk["fold"], chunk["values"]
            ):
                staged_margins = accumulate(
                    predict_leaf_values(models[fold], batch, len(row_indices))
                )
                for rows in batched(
                    tally_rounds(
                        fold, staged_margins, chunk[label].to_numpy()[row_indices]
                    ),
                    _HISTOGRAMS_PER_BATCH,
                ):
                    yield pa.record_batch(
                        list(map(pa.array, zip(*rows))),
                        ["group", "round_no", "slice", "tally"],
                    )

    return df.select("fold", label, double_array(features).alias("values")).mapInArrow(
        build_histograms, TALLY_SCHEMA
    )


def with_score(df: DataFrame, margin: Column) -> DataFrame:
    """Add ``margin`` and the corresponding ``score`` (probability of default)."""
    return df.withColumn("margin", margin).withColumn("score", sigmoid("margin"))


def with_oof_score(df: DataFrame, models: Mapping[int, Model]) -> DataFrame:
    """Add ``fold`` and the out-of-fold ``margin`` and ``score``, for models trained on ID-based folds."""
    return with_score(df.withColumn("fold", fold_by_id()), predict_oof_margin(models))


def is_high_risk(score: ColumnOrName = "score") -> Column:
    return as_column(score) > DECISION_THRESHOLD


def risk_label(score: ColumnOrName = "score") -> Column:
    return when(is_high_risk(score), "HIGH RISK").otherwise("LOW RISK")


def predicted_class(score: ColumnOrName = "score") -> Column:
    """Predict class 1 at or above the threshold. A score equal to it is class 1 but not high risk."""
    return flag(as_column(score) >= DECISION_THRESHOLD)


def with_decisions(scores_df: DataFrame, label: str) -> DataFrame:
    """Add the predicted class, a correctness flag, the confidence and the risk label."""
    return scores_df.withColumns(
        {
            "predicted": predicted_class(),
            "is_correct": predicted_class() == col(label),
            "confidence": F.abs(col("score") - DECISION_THRESHOLD),
            "risk_label": risk_label(),
        }
    )


def count_feature_splits(trees_df: DataFrame) -> DataFrame:
    """Return ``split_count`` per fold and feature, with ``rank_no`` by descending count within each fold."""
    splits_df = trees_df.select("fold", explode("nodes.feature").alias("feature"))
    counts_df = (
        splits_df.filter(col("feature").isNotNull())
        .groupBy("fold", "feature")
        .agg(count("*").alias("split_count"))
    )
    return rank_summary(counts_df, [desc("split_count"), "feature"], by=["fold"])
