"""Jobs that evaluate the saved models on their held-out applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc_nulls_last, lit, when

from riskloom.features.history import HISTORY_COUNT_COLUMNS
from riskloom.features.matrix import feature_names, with_all_features
from riskloom.functions.columns import flag, row_count, sigmoid
from riskloom.operators import evaluation
from riskloom.operators.auc import bounded_auc, with_pooled_group
from riskloom.operators.encoding import melt_categories
from riskloom.operators.relational import melt, ensure_min_partitions, top_k
from riskloom.operators.sampling import assign_stratified_folds, fold_by_id
from riskloom.operators.scoring import (
    is_high_risk,
    predict_oof_margin,
    count_feature_splits,
    with_decisions,
    with_oof_score,
)
from riskloom.plans.exploration import KEY_CATEGORICAL_COLUMNS
from riskloom.schema import CLIENT_ID, LABEL
from riskloom.session import run_concurrently
from riskloom.sources.models import FORM_MODEL, FULL_MODEL, load_model, load_models
from riskloom.sources.run_folder import RunFolder
from riskloom.sources.tables import Tables, read_table
from riskloom.training.settings import BoostingSettings

MINIMUM_AUC = 0.55
STRETCH_AUC = 0.62
TOP_FEATURES = 30


def compute_form_scores(tables: Tables) -> DataFrame:
    """Score labelled applications with the saved form models, adding ``fold``, ``margin`` and ``score``."""
    models = load_models(tables["model_trees"], FORM_MODEL)
    return with_oof_score(tables["application_train"], models)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign labelled applications to five shuffled folds, stratified by label."""
    return assign_stratified_folds(read_table(spark, data_dir, "application_train"))


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-fold score and decision columns for each labelled application."""
    scores_df = compute_form_scores(Tables(spark, data_dir)).select(
        CLIENT_ID, LABEL, "fold", "margin", "score"
    )
    return with_decisions(scores_df, LABEL)


def fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC per fold, with the pooled out-of-fold AUC as fold 0."""
    return evaluation.auc_by_fold(compute_form_scores(Tables(spark, data_dir)))


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``fold_auc`` with guaranteed bounds, for score tables too large to rank on every run."""
    scores_df = compute_form_scores(Tables(spark, data_dir)).select(
        "fold", "score", LABEL
    )
    return bounded_auc(with_pooled_group(scores_df), "score", LABEL, ["fold"])


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and standard deviation of the fold AUCs, the best fold and the pooled AUC."""
    return evaluation.summarise_folds(fold_auc(spark, data_dir))


def best_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the fold with the highest validation AUC, whose form model is kept without refitting."""
    auc_df = evaluation.model_auc(
        compute_form_scores(Tables(spark, data_dir)), ["fold"]
    )
    return top_k(auc_df, 1, desc_nulls_last("auc"), "fold")


def learning_curve(spark: SparkSession, data_dir: str, fold: int = 1) -> DataFrame:
    """Compute one fold's training and validation AUC per boosting round, to diagnose overfitting."""
    tables = Tables(spark, data_dir)
    train_df = ensure_min_partitions(tables["application_train"]).withColumn(
        "held_out", fold_by_id() == fold
    )
    return evaluation.auc_by_round(
        train_df, load_model(tables["model_trees"], FORM_MODEL, fold)
    )


def early_stopping(
    spark: SparkSession, data_dir: str, patience: int = BoostingSettings.patience
) -> DataFrame:
    """Find the early stopping round for each fold's model."""
    tables = Tables(spark, data_dir)
    train_df = ensure_min_partitions(tables["application_train"]).withColumn(
        "fold", fold_by_id()
    )
    curves = evaluation.compute_fold_curves(
        train_df, load_models(tables["model_trees"], FORM_MODEL)
    )
    return evaluation.find_early_stopping_rounds(curves, patience)


def split_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 features by split count for each saved full model."""
    trees_df = read_table(spark, data_dir, "model_trees").filter(
        col("model_name") == FULL_MODEL
    )
    return count_feature_splits(trees_df).filter(col("rank_no") <= TOP_FEATURES)


def select_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most confident correct and incorrect predictions, and the first test client."""
    tables = Tables(spark, data_dir)
    return evaluation.pick_exemplars(
        compute_form_scores(tables), tables["application_test"]
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix at each threshold, showing why accuracy is a misleading metric."""
    return evaluation.confusion_by_cutoff(compute_form_scores(Tables(spark, data_dir)))


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed default rates by score decile."""
    return evaluation.decile_table(compute_form_scores(Tables(spark, data_dir)))


def segment_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute AUC and calibration metrics for each applicant segment."""
    segments_df = melt_categories(
        compute_form_scores(Tables(spark, data_dir)),
        KEY_CATEGORICAL_COLUMNS,
        ["score", LABEL],
    )
    totals = {"score_sum": col("score"), "high_risk": flag(is_high_risk())}
    client_count = col("positives") + col("negatives")
    return evaluation.model_auc(
        segments_df, ["column_name", "category"], totals=totals
    ).select(
        "column_name",
        "category",
        client_count.alias("clients"),
        col("positives").alias("defaults"),
        (col("positives") / client_count).alias("default_rate"),
        (col("score_sum") / client_count).alias("mean_score"),
        (col("high_risk") / client_count).alias("high_risk_share"),
        "auc",
    )


def history_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the full and form models, grouped by the number of history tables containing the applicant."""
    tables = Tables(spark, data_dir)
    trees_df = tables["model_trees"]
    form_models, full_models = run_concurrently(
        spark,
        lambda: load_models(trees_df, FORM_MODEL),
        lambda: load_models(trees_df, FULL_MODEL),
    )
    form_scores_df = with_oof_score(
        tables["application_train"], form_models
    ).withColumnRenamed("score", FORM_MODEL)
    scored_df = with_all_features(form_scores_df, tables).withColumn(
        FULL_MODEL, sigmoid(predict_oof_margin(full_models))
    )
    comparison_df = scored_df.select(
        row_count(HISTORY_COUNT_COLUMNS).cast("string").alias("history_sources"),
        flag(is_high_risk(FORM_MODEL) != is_high_risk(FULL_MODEL)).alias("changed"),
        LABEL,
        FORM_MODEL,
        FULL_MODEL,
    )
    melted_df = melt(
        comparison_df,
        [FORM_MODEL, FULL_MODEL],
        ["history_sources", "changed", LABEL],
        "model",
        "score",
    )
    auc_df = evaluation.model_auc(
        with_pooled_group(melted_df, "history_sources", "all"),
        ["history_sources", "model"],
        totals={"label_changes": col("changed")},
    )
    return auc_df.groupBy("history_sources").agg(
        F.max(col("positives") + col("negatives")).alias("clients"),
        F.max("positives").alias("defaults"),
        *(
            F.max(when(col("model") == name, col("auc"))).alias(f"{name}_auc")
            for name in (FORM_MODEL, FULL_MODEL)
        ),
        F.max("label_changes").alias("label_changes"),
    )


def results_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the results page metrics: dataset size, default rate, AUCs and whether AUC targets are met."""
    tables = Tables(spark, data_dir)
    features_df = with_all_features(tables["application_train"], tables)
    scores_df = with_oof_score(
        features_df, load_models(tables["model_trees"], FULL_MODEL)
    )
    client_count = col("positives") + col("negatives")
    auc = coalesce("auc", lit(0.0))
    metrics_df = evaluation.auc_by_fold(scores_df).select(
        "fold",
        client_count.alias("clients"),
        (col("positives") / client_count).alias("default_rate"),
        (col("negatives") / client_count).alias("always_repaid_accuracy"),
        "auc",
        (auc >= MINIMUM_AUC).alias("meets_minimum"),
        (auc >= STRETCH_AUC).alias("meets_stretch"),
        lit(len(feature_names(features_df))).alias("feature_count"),
    )
    return RunFolder(spark, output_dir).save("results_summary", metrics_df)
