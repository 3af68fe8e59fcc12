"""Test the physical plan properties that jobs need in order to scale to very large tables."""

import re

import pytest

from riskloom.features.history import build_history_features
from riskloom.operators import ranking, relational
from riskloom.plans import (
    evaluation,
    explanation,
    exploration,
    features,
    prediction,
    screening,
    steps,
)
from riskloom.plans.exploration_report import exploration_report
from riskloom.schema import HISTORY_TABLES
from riskloom.sources import storage
from riskloom.sources.tables import Tables
from riskloom.streaming.history import join_client_ids
from tests.support import get_physical_plan, get_sample_data_dir

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def plan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield lambda job: get_physical_plan(job(spark, get_sample_data_dir("sf0.001")))
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def count_keyed_shuffles(plan_text: str) -> int:
    return len(
        re.findall(
            "Exchange (?:hash|range)partitioning|Exchange SinglePartition", plan_text
        )
    )


def test_scans_prune_unused_columns(plan):
    plan_text = plan(exploration.default_rate_by_bureau_count)
    assert sorted(re.findall(r"ReadSchema: struct<(.*)>", plan_text)) == [
        "sk_id_curr:bigint",
        "sk_id_curr:bigint,target:int",
    ]
    assert "organization_type" not in plan(evaluation.out_of_fold_scores)


def test_filters_are_pushed_down_to_scan(plan):
    assert "EqualTo(target,1)" in plan(steps.employed_defaulters)


@pytest.mark.parametrize(
    "job",
    [
        features.previous_application_features,
        features.pos_cash_features,
        features.credit_card_features,
        features.installment_features,
    ],
)
def test_rollup_uses_partial_aggregation_before_single_shuffle(plan, job):
    plan_text = plan(job)
    assert count_keyed_shuffles(plan_text) == 1
    assert re.search(
        r"Exchange hashpartitioning.*\n.*HashAggregate.*partial_", plan_text
    )


def test_history_joins_add_no_shuffle_or_forced_broadcast(spark):
    tables = Tables(spark, get_sample_data_dir("sf0.001"))
    plan_text = get_physical_plan(
        build_history_features(tables["application_train"], tables)
    )
    # One shuffle per table scan, plus one to aggregate bureau credits by client.
    assert count_keyed_shuffles(plan_text) == plan_text.count("FileScan") + 1 == 8
    assert "Broadcast" not in plan_text


@pytest.mark.parametrize(
    "job",
    [
        evaluation.out_of_fold_scores,
        prediction.classify_scores,
        explanation.shapley_values,
        explanation.shapley_waterfall,
    ],
)
def test_scoring_and_explanation_jobs_have_no_keyed_shuffles(plan, job):
    assert count_keyed_shuffles(plan(job)) == 0


@pytest.mark.parametrize(
    "job",
    [
        evaluation.out_of_fold_scores,
        evaluation.cv_summary,
        evaluation.select_exemplars,
        evaluation.threshold_sweep,
        evaluation.segment_auc,
        explanation.shapley_values,
        explanation.shapley_waterfall,
        explanation.shapley_global_importance,
    ],
)
def test_trees_are_evaluated_once(plan, job):
    assert len(re.findall("ArrowEvalPython|MapInArrow", plan(job))) == 1


@pytest.mark.parametrize(
    "job",
    [
        exploration.missing_summary,
        exploration.correlation_matrix,
        screening.feature_auc_ranking,
    ],
)
def test_multi_column_statistics_use_single_scan(plan, job):
    assert plan(job).count("FileScan") == 1


def test_background_sample_avoids_full_sort(plan):
    assert "TakeOrderedAndProject(limit=100" in plan(explanation.background_sample)


@pytest.mark.parametrize("job", [evaluation.learning_curve, evaluation.early_stopping])
def test_learning_curves_shuffle_packed_counts_without_exploding_rows(plan, job):
    plan_text = plan(job)
    assert "Generate" not in plan_text
    assert re.findall(r"MapInArrow (\w+)", plan_text) == ["merge", "tally"]
    assert count_keyed_shuffles(plan_text[plan_text.index("MapInArrow merge") :]) == 1


def test_correlation_matrix_uses_no_python_udfs(plan):
    plan_text = plan(exploration.correlation_matrix)
    assert (
        not re.search("Arrow|Python|Window", plan_text)
        and count_keyed_shuffles(plan_text) == 1
    )


def test_small_batch_join_does_not_shuffle_bureau_table(spark):
    bureau_df = Tables(spark, get_sample_data_dir("sf0.001"))["bureau"]
    assert (
        count_keyed_shuffles(
            get_physical_plan(
                join_client_ids(spark.range(3).toDF("sk_id_bureau"), bureau_df)
            )
        )
        == 0
    )


def test_exploration_report_scans_each_history_table_at_most_twice(
    spark, plan, monkeypatch
):
    plans = []
    write_table = storage.write_table
    checkpoint = relational.checkpoint

    def capture_plans(action):
        return lambda df, *args, **kwargs: plans.append(
            get_physical_plan(df)
        ) or action(df, *args, **kwargs)

    monkeypatch.setattr(storage, "write_table", capture_plans(write_table))
    monkeypatch.setattr(relational, "checkpoint", capture_plans(checkpoint))
    monkeypatch.setattr(ranking, "checkpoint", capture_plans(checkpoint))
    plan(exploration_report)
    assert all(
        1 <= "".join(plans).count(f"/{name}.parquet") <= 2 for name in HISTORY_TABLES
    )
