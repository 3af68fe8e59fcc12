"""End-to-end tests for training, resuming and prediction.

One run uses the default settings. The others test orchestration and use fewer trees for speed.
"""

import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from riskloom.plans import exploration, prediction
from riskloom.plans.exploration_report import APPLICATION_SECTIONS, exploration_report
from riskloom.sources.run_folder import RunFolder
from riskloom.sources.tables import read_table
from tests.support import assert_same_rows, pairwise_auc, collect_sorted_tuples


def compute_auc(pdf: pd.DataFrame, score_column: str = "score") -> float:
    return pairwise_auc(pdf[score_column].tolist(), pdf.target.tolist())


def test_prediction_before_training_reports_missing_artifacts(spark, tmp_path):
    with pytest.raises(
        FileNotFoundError, match="lacks model.*oof_scores.*run the training job first"
    ):
        prediction.predict(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="lacks train_profiles"):
        prediction.load_run_data(spark, str(tmp_path))


def test_saving_run_data_overwrites_previous_output(
    spark, awkward_data, barren_data, tmp_path
):
    prediction.run_data_store(spark, awkward_data, str(tmp_path))
    assert prediction.run_data_store(spark, barren_data, str(tmp_path)).count() == 5


def test_exploration_report_contains_every_section(spark, awkward_data, tmp_path):
    headline_df = exploration_report(spark, awkward_data, str(tmp_path))
    report = RunFolder(spark, str(tmp_path))
    assert (
        collect_sorted_tuples(report.load("headline_figures"))
        == collect_sorted_tuples(headline_df)
        and headline_df.count() == 28
    )
    history_jobs = (
        exploration.history_histograms,
        exploration.status_value_counts,
        exploration.default_rate_by_bureau_count,
        exploration.default_rate_by_refusal_ratio,
    )
    for name, section_job in (
        APPLICATION_SECTIONS | {job.__name__: job for job in history_jobs}
    ).items():
        assert_same_rows(
            report.load(name).toArrow(), section_job(spark, awkward_data).toArrow()
        )
