"""Model inference: the prediction job, submission files, and runs built from saved models."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, lit

from riskloom.features.matrix import build_matrices, with_all_features
from riskloom.functions.trees import Model
from riskloom.operators.auc import POOLED_FOLD
from riskloom.operators.evaluation import auc_by_fold, pick_exemplars
from riskloom.operators.relational import (
    join_rollups,
    collect_bounded,
    select_existing,
    union_tagged,
)
from riskloom.operators.reports import PROFILE_COLUMNS
from riskloom.operators.sampling import FOLDS
from riskloom.operators.scoring import (
    predict_margin,
    predict_mean_score,
    predicted_class,
    risk_label,
    with_oof_score,
    with_score,
)
from riskloom.plans.evaluation import compute_form_scores
from riskloom.plans.features import save_matrices
from riskloom.plans.run_reports import client_reports, open_finished_run
from riskloom.schema import CLIENT_ID, LABEL, get_numeric_features
from riskloom.session import run_concurrently
from riskloom.sources.csv_tables import read_submission, write_submission
from riskloom.sources.models import FORM_MODEL, FULL_MODEL, load_model, load_models
from riskloom.sources.run_folder import RunFolder, SavedModel
from riskloom.sources.storage import generate_temp_path
from riskloom.sources.tables import Tables
from riskloom.training.cross_validation import best_of

log = logging.getLogger(__name__)

SUBMISSION = "submission.csv"
_NUM_EXEMPLARS = 3


def save_profiles(run: RunFolder, tables: Tables) -> None:
    """Save the raw application columns used in client reports, skipping any that are missing."""
    run.save_all(
        train_profiles=select_existing(
            tables["application_train"], [*PROFILE_COLUMNS, LABEL]
        ),
        test_profiles=select_existing(tables["application_test"], PROFILE_COLUMNS),
    )


def save_scores(run: RunFolder, scores_df: DataFrame) -> dict[int, float | None]:
    """Save the out-of-fold scores, labels and AUC metrics, and return the AUC of each fold."""
    saved_df = run.save(
        "oof_scores", scores_df.select(CLIENT_ID, LABEL, "fold", "margin", "score")
    )
    auc_rows = collect_bounded(
        auc_by_fold(saved_df), FOLDS + 1, "the fold AUCs"
    ).to_pylist()
    aucs = dict.fromkeys(range(FOLDS + 1)) | {
        row["fold"]: row["auc"] for row in auc_rows
    }
    run.save_json("auc.json", {"oof_auc": aucs.pop(POOLED_FOLD), "by_fold": aucs})
    return aucs


def save_best_model(
    run: RunFolder,
    rows: DataFrame,
    name: str,
    models: Mapping[int, Model],
    features: list[str],
) -> None:
    """Compute and save the out-of-fold scores, then save the best fold's model."""
    best_fold = best_of(save_scores(run, with_oof_score(rows, models)))
    run.save_model(SavedModel(name, best_fold, models[best_fold], features))


def prepare_run(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> RunFolder:
    """Populate a run folder from the saved full models, as if the training job had just fitted them."""
    tables = Tables(spark, data_dir)
    run = RunFolder(spark, run_dir)
    with run.rewriting():
        matrices, models, _ = run_concurrently(
            spark,
            lambda: save_matrices(build_matrices(tables), run),
            lambda: load_models(tables["model_trees"], FULL_MODEL),
            lambda: save_profiles(run, tables),
        )
        save_best_model(run, matrices.train, FULL_MODEL, models, matrices.features)
    return run


def report_exemplars(run: RunFolder, model: Model) -> DataFrame:
    """Write ``client_reports`` for three exemplar clients.

    These are the most confident correct prediction, the most confident incorrect prediction,
    and the first test client.
    """
    exemplars_df = pick_exemplars(
        run.load("oof_scores"), run.load("test_matrix")
    ).select("client_role", CLIENT_ID)
    exemplars_table = collect_bounded(
        exemplars_df, _NUM_EXEMPLARS, "the exemplary clients"
    )
    client_ids = exemplars_table[CLIENT_ID].to_pylist()
    reports_df = client_reports(
        run, model, lambda df: df.filter(col(CLIENT_ID).isin(client_ids))
    ).drop("split", LABEL)
    roles_df = run.spark.createDataFrame(exemplars_table, exemplars_df.schema)
    return run.save(
        "client_reports",
        reports_df.join(roles_df, CLIENT_ID).select("client_role", *reports_df.columns),
    )


def predict(
    spark: SparkSession, run_dir: str, submission_path: str | None = None
) -> DataFrame:
    """Write the three exemplar reports and score the test set, using only the run folder.

    Overwrites any existing submission, by default the training job's. Returns the submission as
    read back, with columns added for the model's fold and the run's out-of-fold AUC.
    """
    run = open_finished_run(spark, run_dir)
    model = run.load_model()
    oof_auc = run.load_json("auc.json")["oof_auc"]
    log.info(
        "Scoring with the model of fold %d; out-of-fold AUC %s", model.fold, oof_auc
    )
    submission_path = submission_path or run.path_of(SUBMISSION)
    scores_df = with_score(run.load("test_matrix"), predict_margin(model.trees))
    run_concurrently(
        spark,
        lambda: report_exemplars(run, model.trees),
        lambda: write_submission(scores_df, submission_path),
    )
    return read_submission(spark, submission_path).withColumns(
        {"best_fold": lit(model.fold), "oof_auc": lit(oof_auc).cast("double")}
    )


def prediction_run(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Build a run from the saved full models and execute the prediction job on it."""
    return predict(spark, prepare_run(spark, data_dir, run_dir).path)


def exemplar_reports(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Build a run from the saved full models and return its exemplar reports, one row per waterfall step."""
    run = prepare_run(spark, data_dir, run_dir)
    steps_df = report_exemplars(run, run.load_model().trees).select(
        "*", inline("waterfall")
    )
    return steps_df.select(
        "client_role",
        "step_no",
        CLIENT_ID,
        "score",
        "risk_label",
        "model_margin",
        "base_value",
        "feature",
        "shapley",
    )


def load_run_data(spark: SparkSession, run_dir: str) -> DataFrame:
    """Load all applicant profiles from a saved run, with the label and ``oof_score`` for training rows."""
    run = RunFolder(spark, run_dir)
    run.require("train_profiles", "test_profiles", "oof_scores", "auc.json")
    scores_df = run.load("oof_scores").select(
        CLIENT_ID, col("score").alias("oof_score")
    )
    train_df = join_rollups(run.load("train_profiles"), CLIENT_ID, scores_df)
    return union_tagged("split", {"train": train_df, "test": run.load("test_profiles")})


def run_data_store(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Save profiles and the form models' out-of-fold scores for later reports, and reload them."""
    tables = Tables(spark, data_dir)
    run = RunFolder(spark, run_dir)
    run_concurrently(
        spark,
        lambda: save_profiles(run, tables),
        lambda: save_scores(run, compute_form_scores(tables)),
    )
    return load_run_data(spark, run.path)


def model_store(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Save the best form model with its feature names, then reload it and score the test set."""
    tables = Tables(spark, data_dir)
    run = RunFolder(spark, run_dir)
    train_df = tables["application_train"]
    models = load_models(tables["model_trees"], FORM_MODEL)
    save_best_model(
        run, train_df, FORM_MODEL, models, get_numeric_features(train_df.schema)
    )
    saved_model = run.load_model()
    scores_df = with_score(
        tables["application_test"], predict_margin(saved_model.trees)
    )
    return scores_df.select(CLIENT_ID, lit(saved_model.fold).alias("fold"), "score")


def predict_probability(spark: SparkSession, data_dir: str, fold: int = 1) -> DataFrame:
    """Predict each test application's log-odds and probability of default using one fold's form model."""
    tables = Tables(spark, data_dir)
    margin = predict_margin(load_model(tables["model_trees"], FORM_MODEL, fold))
    return with_score(tables["application_test"], margin).select(
        CLIENT_ID, "margin", "score"
    )


def classify_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the predicted class and risk label from the ``predict_probability`` scores."""
    return predict_probability(spark, data_dir).select(
        CLIENT_ID,
        "score",
        predicted_class().alias("predicted"),
        risk_label().alias("risk_label"),
    )


def single_model_submission(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write the ``predict_probability`` scores as a submission and read it back."""
    path = path or generate_temp_path(spark, "submission")
    write_submission(predict_probability(spark, data_dir), path)
    return read_submission(spark, path)


def _predict_fold_average(rows: DataFrame, tables: Tables, name: str) -> DataFrame:
    models = list(load_models(tables["model_trees"], name).values())
    return rows.select(CLIENT_ID, predict_mean_score(models).alias("score"))


def fold_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test application's probability of default, averaged over the five full models."""
    tables = Tables(spark, data_dir)
    return _predict_fold_average(
        with_all_features(tables["application_test"], tables), tables, FULL_MODEL
    )


def fold_average_submission(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write a submission of test probabilities averaged over the five form models and read it back."""
    tables = Tables(spark, data_dir)
    path = path or generate_temp_path(spark, "submission")
    write_submission(
        _predict_fold_average(tables["application_test"], tables, FORM_MODEL), path
    )
    return read_submission(spark, path)
