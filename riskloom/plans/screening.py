"""Feature screening jobs: missing values, predictive power and redundancy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest

from riskloom.features.matrix import build_matrices, feature_names, train_matrix
from riskloom.functions.columns import percent
from riskloom.operators.auc import roc_auc
from riskloom.operators.correlation import correlate_columns, screen_against_label
from riskloom.operators.profiling import count_missing
from riskloom.operators.ranking import rank_key, rank_summary
from riskloom.operators.relational import (
    create_literal_df,
    melt,
    ensure_min_partitions,
    union_by_name,
)
from riskloom.schema import LABEL, get_numeric_features
from riskloom.sources.tables import Tables, read_table

REDUNDANT_CORRELATION = 0.95
# Any two points are collinear, so a meaningful correlation needs this many rows with both values.
MIN_SHARED_ROWS = 3


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model feature's correlation with the label and its mean per class."""
    matrix = train_matrix(Tables(spark, data_dir))
    return screen_against_label(
        matrix, feature_names(matrix), LABEL
    ).withColumnsRenamed(
        {"mean_negative": "mean_repaid", "mean_positive": "mean_default"}
    )


def feature_missing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model feature's missing count and percentage in the train and test matrices."""
    matrices = build_matrices(Tables(spark, data_dir))

    def summarise_missing(matrix: DataFrame, split: str) -> DataFrame:
        return count_missing(matrix, matrices.features).select(
            col("column_name").alias("feature"),
            col("column_no").alias("feature_no"),
            col("missing_count").alias(f"{split}_missing"),
            percent("missing_count", "row_count").alias(f"{split}_missing_percent"),
        )

    joined_df = summarise_missing(matrices.train, "train").join(
        summarise_missing(matrices.test, "test"), ["feature", "feature_no"]
    )
    return joined_df.select(
        "feature",
        "feature_no",
        "train_missing",
        "test_missing",
        "train_missing_percent",
        "test_missing_percent",
    )


def redundant_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of highly correlated model features."""
    matrix = train_matrix(Tables(spark, data_dir))
    pairs_df = correlate_columns(
        matrix, sorted(feature_names(matrix), reverse=True)
    ).drop("mean_a")
    return pairs_df.filter(
        (col("pair_count") >= MIN_SHARED_ROWS)
        & (F.abs("correlation") >= REDUNDANT_CORRELATION)
    ).withColumnsRenamed({"column_a": "feature_a", "column_b": "feature_b"})


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank numeric application columns by univariate ROC AUC, using the greater of AUC and 1 - AUC."""
    train_df = read_table(spark, data_dir, "application_train")
    features = get_numeric_features(train_df.schema)
    unpivoted_df = melt(
        ensure_min_partitions(train_df), features, [LABEL], name="feature"
    )
    all_features_df = union_by_name(
        [unpivoted_df, create_literal_df(spark, zip(features), "feature string")]
    )
    auc_df = roc_auc(all_features_df, "value", LABEL, ["feature"])
    strength_df = auc_df.withColumn("strength", greatest("auc", 1 - col("auc")))
    return rank_summary(
        strength_df, [rank_key("strength").desc_nulls_last(), "feature"]
    )
