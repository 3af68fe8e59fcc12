"""Batch Shapley explanations and client reports, using the first fold's form model.

See ``run_reports`` for the equivalents that use the model saved by a training run.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, inline

from riskloom.features.application import union_applications
from riskloom.features.history import prefilter_history
from riskloom.features.matrix import with_all_features
from riskloom.operators.explain import (
    attribution_rows,
    waterfall_rows,
    with_attributions,
    with_waterfall,
)
from riskloom.operators.histogram import BIN_COLUMNS
from riskloom.operators.ranking import rank_key, rank_summary
from riskloom.operators.relational import ensure_min_partitions
from riskloom.operators.reports import (
    population_entries,
    population_histograms,
    profile_measures,
    with_client_pages,
)
from riskloom.operators.sampling import draw_sample
from riskloom.operators.scoring import (
    predict_margin,
    risk_label,
    count_feature_splits,
    with_score,
)
from riskloom.plans.run_reports import client_reports, explain_rows, open_finished_run
from riskloom.schema import CLIENT_ID, LABEL
from riskloom.sources.models import FORM_MODEL, FULL_MODEL, load_model
from riskloom.sources.run_folder import RunFolder
from riskloom.sources.tables import Tables, read_table

EXPLAINED_FOLD = 1


def _explain_applications(tables: Tables, table_name: str) -> DataFrame:
    """Add scores and feature attributions to an application table, using the first fold's form model."""
    model = load_model(tables["model_trees"], FORM_MODEL, EXPLAINED_FOLD)
    scored_df = with_score(
        ensure_min_partitions(tables[table_name]), predict_margin(model)
    )
    return with_attributions(scored_df, model, draw_sample(tables["application_train"]))


def _explain_with_history(tables: Tables) -> DataFrame:
    """Add feature attributions to the test applications, using the first fold's full model."""
    model = load_model(tables["model_trees"], FULL_MODEL, EXPLAINED_FOLD)
    sample_df = draw_sample(tables["application_train"])
    background_df = with_all_features(sample_df, prefilter_history(sample_df, tables))
    return with_attributions(
        with_all_features(tables["application_test"], tables), model, background_df
    )


def background_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic sample of labelled applications used as the Shapley background dataset."""
    return draw_sample(
        read_table(spark, data_dir, "application_train").select(CLIENT_ID)
    )


def base_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Shapley base value: the mean log-odds over the background sample."""
    tables = Tables(spark, data_dir)
    margin = predict_margin(
        load_model(tables["model_trees"], FORM_MODEL, EXPLAINED_FOLD)
    )
    return with_score(draw_sample(tables["application_train"]), margin).agg(
        count("*").alias("background_rows"), avg("margin").alias("base_value")
    )


def shapley_values(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Compute each form feature's contribution to each test application's log-odds.

    If ``run_dir`` is set, use that run's model and test applications instead.
    """
    if run_dir:
        run = open_finished_run(spark, run_dir)
        return attribution_rows(
            explain_rows(run, run.load_model().trees, run.load("test_matrix")),
            [CLIENT_ID],
        )
    explained_df = _explain_applications(Tables(spark, data_dir), "application_test")
    return attribution_rows(explained_df, [CLIENT_ID])


def shapley_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each test application's waterfall from the base value to its log-odds, in at most 15 steps."""
    explained_df = _explain_applications(Tables(spark, data_dir), "application_test")
    return waterfall_rows(with_waterfall(explained_df), [CLIENT_ID])


def history_shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``shapley_values`` for the full model, which includes history features."""
    explained_df = _explain_with_history(Tables(spark, data_dir))
    return attribution_rows(explained_df, [CLIENT_ID])


def history_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``shapley_waterfall`` for the full model, which includes history features."""
    return waterfall_rows(
        with_waterfall(_explain_with_history(Tables(spark, data_dir))), [CLIENT_ID]
    )


def shapley_global_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by mean absolute Shapley value over labelled applications, and include split counts."""
    tables = Tables(spark, data_dir)
    shapley_stats_df = (
        attribution_rows(_explain_applications(tables, "application_train"), keep=[])
        .groupBy("feature")
        .agg(
            avg(F.abs("shapley")).alias("mean_abs_shapley"),
            avg("shapley").alias("mean_shapley"),
        )
    )
    trees_df = tables["model_trees"].filter(
        (col("model_name") == FORM_MODEL) & (col("fold") == EXPLAINED_FOLD)
    )
    importance_df = count_feature_splits(trees_df).join(
        shapley_stats_df, "feature", "left"
    )
    return rank_summary(
        importance_df.select(
            "feature", "mean_abs_shapley", "mean_shapley", "split_count"
        ),
        [rank_key("mean_abs_shapley").desc(), "feature"],
    )


def client_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twelve scaled and rounded measures on the first page of each applicant's report."""
    measures = (expr.alias(name) for name, expr in profile_measures().items())
    return union_applications(Tables(spark, data_dir)).select(
        "split", CLIENT_ID, *measures
    )


def client_vs_population(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training population's histograms and return each test applicant's bin assignments."""
    tables = Tables(spark, data_dir)
    histograms_df = RunFolder(spark, output_dir).save(
        "population_histograms", population_histograms(tables["application_train"])
    )
    binned_df = tables["application_test"].select(
        CLIENT_ID, inline(population_entries(histograms_df))
    )
    return binned_df.select(
        CLIENT_ID, "column_name", "client_value", "population_count", *BIN_COLUMNS
    )


def client_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_dir: str | None = None,
) -> DataFrame:
    """Write one record per test applicant: score, risk label, profile, population comparison and waterfall.

    If ``run_dir`` is set, use that run's model and test applications instead.
    """
    if run_dir:
        run = open_finished_run(spark, run_dir)
        reports_df = client_reports(run, run.load_model().trees).filter(
            "split = 'test'"
        )
        return RunFolder(spark, output_dir).save(
            "client_reports", reports_df.drop("split", LABEL, "model_margin")
        )
    tables = Tables(spark, data_dir)
    explained_df = with_waterfall(_explain_applications(tables, "application_test"))
    reports_df = with_client_pages(
        explained_df, population_histograms(tables["application_train"])
    ).select(
        CLIENT_ID,
        "score",
        risk_label().alias("risk_label"),
        "base_value",
        "profile",
        "population",
        "waterfall",
    )
    return RunFolder(spark, output_dir).save("client_reports", reports_df)
