"""Every job with a fixed result gives the same rows as its SQL, on ordinary and on awkward tables."""

from functools import partial

import pyarrow as pa
import pytest

from riskloom.plans import (
    evaluation,
    evaluation_sql,
    explanation,
    explanation_sql,
    exploration,
    exploration_report,
    exploration_sql,
    features,
    features_sql,
    intake,
    intake_sql,
    prediction,
    prediction_sql,
    quality,
    quality_sql,
    screening,
    screening_sql,
    steps,
    steps_sql,
)
from riskloom.session import run_concurrently
from riskloom.streaming import history as history_streams
from riskloom.streaming import history_sql as history_streams_sql
from riskloom.streaming import intake as intake_streams
from riskloom.streaming import intake_sql as intake_streams_sql
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    get_sample_data_dir,
)

REFERENCE_SQL_BY_JOB = {
    intake.application_csv_ingest: intake_sql.INGESTED_APPLICATIONS_SQL,
    intake.delivery_audit: intake_sql.DELIVERY_AUDIT_SQL,
    intake.csv_schema_inference: intake_sql.CSV_SCHEMA_INFERENCE_SQL,
    intake.application_upsert: intake_sql.PENDING_APPLICATIONS_SQL,
    intake.score_new_applications: intake_sql.NEW_APPLICATION_SCORES_SQL,
    quality.key_integrity_audit: quality_sql.KEY_INTEGRITY_AUDIT_SQL,
    quality.history_grain_audit: quality_sql.HISTORY_GRAIN_AUDIT_SQL,
    quality.train_test_drift: quality_sql.TRAIN_TEST_DRIFT_SQL,
    features.feature_matrix_build: features_sql.FEATURE_ARRAYS_SQL,
    features.feature_matrix: features_sql.SHARED_CODE_MATRIX_SQL,
    features.application_features: features_sql.APPLICATION_FEATURES_SQL,
    features.payment_row_features: features_sql.PAYMENT_ROW_FEATURES_SQL,
    features.bureau_balance_features: features_sql.BUREAU_BALANCE_FEATURES_SQL,
    features.bureau_credit_history: features_sql.BUREAU_CREDIT_HISTORY_SQL,
    features.bureau_features: features_sql.BUREAU_FEATURES_SQL,
    features.previous_application_features: features_sql.PREVIOUS_APPLICATION_FEATURES_SQL,
    features.pos_cash_features: features_sql.POS_CASH_FEATURES_SQL,
    features.credit_card_features: features_sql.CREDIT_CARD_FEATURES_SQL,
    features.installment_features: features_sql.INSTALLMENT_FEATURES_SQL,
    features.previous_loan_history: features_sql.PREVIOUS_LOAN_HISTORY_SQL,
    features.category_dictionary: features_sql.CATEGORY_DICTIONARY_SQL,
    features.encode_with_train_dictionary: features_sql.ENCODED_TEST_SQL,
    features.incremental_pos_features: features_sql.INCREMENTAL_POS_FEATURES_SQL,
    features.dpd_trend_features: features_sql.DPD_TRENDS_SQL,
    features.target_encoding: features_sql.TARGET_ENCODING_SQL,
    exploration_report.exploration_report: exploration_sql.HEADLINE_FIGURES_SQL,
    exploration.table_shapes: exploration_sql.TABLE_SHAPES_SQL,
    exploration.preview_rows: exploration_sql.PREVIEW_ROWS_SQL,
    exploration.class_balance: exploration_sql.CLASS_BALANCE_SQL,
    exploration.missing_summary: exploration_sql.MISSING_SUMMARY_SQL,
    exploration.high_missing_columns: exploration_sql.HIGH_MISSING_COLUMNS_SQL,
    exploration.emptiest_columns: exploration_sql.EMPTIEST_COLUMNS_SQL,
    exploration.sentinel_rate: exploration_sql.SENTINEL_RATE_SQL,
    exploration.employment_histogram: exploration_sql.EMPLOYMENT_HISTOGRAM_SQL,
    exploration.amount_histograms: exploration_sql.AMOUNT_HISTOGRAMS_SQL,
    exploration.density_by_class: exploration_sql.DENSITY_BY_CLASS_SQL,
    exploration.history_histograms: exploration_sql.HISTORY_HISTOGRAMS_SQL,
    exploration.application_value_counts: exploration_sql.APPLICATION_VALUE_COUNTS_SQL,
    exploration.status_value_counts: exploration_sql.STATUS_VALUE_COUNTS_SQL,
    exploration.default_rate_by_category: exploration_sql.DEFAULT_RATE_BY_CATEGORY_SQL,
    exploration.default_rate_by_age: exploration_sql.DEFAULT_RATE_BY_AGE_SQL,
    exploration.default_rate_by_bureau_count: exploration_sql.DEFAULT_RATE_BY_BUREAU_COUNT_SQL,
    exploration.default_rate_by_refusal_ratio: exploration_sql.DEFAULT_RATE_BY_REFUSAL_RATIO_SQL,
    exploration.default_rate_by_lateness_trend: exploration_sql.DEFAULT_RATE_BY_LATENESS_TREND_SQL,
    exploration.correlation_matrix: exploration_sql.CORRELATION_MATRIX_SQL,
    exploration.target_correlation: exploration_sql.TARGET_CORRELATION_SQL,
    exploration.derived_feature_correlation: exploration_sql.DERIVED_FEATURE_CORRELATION_SQL,
    exploration.client_behaviour_metrics: exploration_sql.CLIENT_BEHAVIOUR_METRICS_SQL,
    exploration.behaviour_correlation: exploration_sql.BEHAVIOUR_CORRELATION_SQL,
    exploration.key_coverage: exploration_sql.KEY_COVERAGE_SQL,
    exploration.loans_per_client: exploration_sql.LOANS_PER_CLIENT_SQL,
    exploration.mean_dpd_rate: exploration_sql.MEAN_DPD_RATE_SQL,
    exploration.payment_timeliness: exploration_sql.PAYMENT_TIMELINESS_SQL,
    screening.feature_target_correlation: screening_sql.FEATURE_TARGET_CORRELATION_SQL,
    screening.feature_missing_summary: screening_sql.FEATURE_MISSING_SUMMARY_SQL,
    screening.redundant_feature_pairs: screening_sql.REDUNDANT_FEATURE_PAIRS_SQL,
    screening.feature_auc_ranking: screening_sql.FEATURE_AUC_RANKING_SQL,
    evaluation.out_of_fold_scores: evaluation_sql.OUT_OF_FOLD_SCORES_SQL,
    evaluation.fold_auc: evaluation_sql.FOLD_AUC_SQL,
    evaluation.cv_summary: evaluation_sql.CV_SUMMARY_SQL,
    evaluation.best_fold: evaluation_sql.BEST_FOLD_SQL,
    evaluation.learning_curve: evaluation_sql.LEARNING_CURVE_SQL,
    evaluation.early_stopping: evaluation_sql.EARLY_STOPPING_SQL,
    evaluation.split_importance: evaluation_sql.SPLIT_IMPORTANCE_SQL,
    evaluation.select_exemplars: evaluation_sql.EXEMPLARS_SQL,
    evaluation.threshold_sweep: evaluation_sql.THRESHOLD_SWEEP_SQL,
    evaluation.score_deciles: evaluation_sql.SCORE_DECILES_SQL,
    evaluation.segment_auc: evaluation_sql.SEGMENT_AUC_SQL,
    evaluation.history_uplift: evaluation_sql.HISTORY_UPLIFT_SQL,
    evaluation.results_summary: evaluation_sql.RESULTS_SUMMARY_SQL,
    explanation.background_sample: explanation_sql.BACKGROUND_SAMPLE_SQL,
    explanation.base_value: explanation_sql.BASE_VALUE_SQL,
    explanation.shapley_values: explanation_sql.SHAPLEY_VALUES_SQL,
    explanation.shapley_waterfall: explanation_sql.SHAPLEY_WATERFALL_SQL,
    explanation.history_shapley_values: explanation_sql.HISTORY_SHAPLEY_VALUES_SQL,
    explanation.history_waterfall: explanation_sql.HISTORY_WATERFALL_SQL,
    explanation.shapley_global_importance: explanation_sql.SHAPLEY_GLOBAL_IMPORTANCE_SQL,
    explanation.client_profile: explanation_sql.CLIENT_PROFILE_SQL,
    explanation.client_vs_population: explanation_sql.CLIENT_VS_POPULATION_SQL,
    explanation.client_report: explanation_sql.CLIENT_REPORT_SQL,
    prediction.prediction_run: prediction_sql.PREDICTION_RUN_SQL,
    prediction.exemplar_reports: prediction_sql.EXEMPLAR_REPORTS_SQL,
    prediction.run_data_store: prediction_sql.RUN_DATA_SQL,
    prediction.model_store: prediction_sql.BEST_FORM_MODEL_SCORES_SQL,
    prediction.predict_probability: prediction_sql.TEST_PROBABILITIES_SQL,
    prediction.classify_scores: prediction_sql.TEST_CLASSES_SQL,
    prediction.single_model_submission: prediction_sql.SINGLE_MODEL_SUBMISSION_SQL,
    prediction.fold_average: prediction_sql.FOLD_AVERAGE_SQL,
    prediction.fold_average_submission: prediction_sql.FOLD_AVERAGE_SUBMISSION_SQL,
    intake_streams.stream_application_scoring: intake_streams_sql.LATEST_APPLICATION_SCORES_SQL,
    intake_streams.stream_daily_intake: intake_streams_sql.DAILY_INTAKE_SQL,
    history_streams.stream_installment_features: features_sql.INSTALLMENT_FEATURES_SQL,
    history_streams.stream_bureau_delinquency: history_streams_sql.BUREAU_DELINQUENCY_SQL,
    history_streams.stream_monthly_pos_delinquency: history_streams_sql.MONTHLY_POS_DELINQUENCY_SQL,
    history_streams.stream_latest_card_state: history_streams_sql.LATEST_CARD_STATE_SQL,
    steps.stacked_applications: features_sql.APPLICATIONS_SQL,
    steps.profile_columns: steps_sql.PROFILE_COLUMNS_SQL,
    steps.aligned_applications: steps_sql.ALIGNED_APPLICATIONS_SQL,
    steps.employed_defaulters: steps_sql.EMPLOYED_DEFAULTERS_SQL,
    steps.high_risk_applications: steps_sql.HIGH_RISK_APPLICATIONS_SQL,
    steps.cleaned_employment: steps_sql.CLEANED_EMPLOYMENT_SQL,
    steps.overdue_months: steps_sql.OVERDUE_MONTHS_SQL,
    steps.burden_ratios: steps_sql.BURDEN_RATIOS_SQL,
    steps.age_and_tenure: steps_sql.AGE_AND_TENURE_SQL,
    steps.age_bands: steps_sql.AGE_BANDS_SQL,
    steps.external_score_summary: steps_sql.EXTERNAL_SCORE_SUMMARY_SQL,
    steps.external_score_products: steps_sql.EXTERNAL_SCORE_PRODUCTS_SQL,
    steps.document_counts: steps_sql.DOCUMENT_COUNTS_SQL,
    steps.encoded_categories: features_sql.ENCODED_TRAIN_SQL,
    steps.clipped_card_months: steps_sql.CLIPPED_CARD_MONTHS_SQL,
    steps.card_summaries: steps_sql.CARD_SUMMARIES_SQL,
    steps.loans_with_card_summaries: steps_sql.LOANS_WITH_CARD_SUMMARIES_SQL,
    steps.application_outcomes: steps_sql.APPLICATION_OUTCOMES_SQL,
    steps.refusal_shares: steps_sql.REFUSAL_SHARES_SQL,
    steps.labelled_lateness: steps_sql.LABELLED_LATENESS_SQL,
    steps.external_score_auc: steps_sql.EXTERNAL_SCORE_AUC_SQL,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_its_sql(spark, awkward_data, barren_data, job):
    def check(data_dir):
        result = job(spark, data_dir)
        assert_matches_sql(result, REFERENCE_SQL_BY_JOB[job], data_dir)
        plan = get_physical_plan(result)
        for step in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
            assert step not in plan

    folders = (get_sample_data_dir("sf0.01"), awkward_data, barren_data)
    run_concurrently(spark, *(partial(check, folder) for folder in folders))


@pytest.mark.parametrize(
    "other",
    [
        {"id": [1, 2], "x": [0.5, 0.0]},
        {"id": [1, 2], "x": [0.500001, None]},
        {"id": [2, 1], "x": [0.5, None]},
        {"id": [1.0, 2.0], "x": [0.5, None]},
        {"id": [1, 2, 2], "x": [0.5, None, None]},
    ],
)
def test_the_comparison_notices_a_difference(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"id": [1, 2], "x": [0.5, None]}), pa.table(other))
