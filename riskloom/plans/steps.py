"""Individual transformations from the feature and exploration jobs, run over full tables.

Use these to debug a feature by inspecting one transformation at a time alongside its inputs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features import application, history
from riskloom.features.application import EXTERNAL_SCORES
from riskloom.functions.columns import (
    clip,
    assign_band,
    days_to_years,
    is_sentinel,
    sentinel_to_null,
)
from riskloom.operators import rollup as stats
from riskloom.operators.auc import roc_auc
from riskloom.operators.encoding import encode, fit_dictionary
from riskloom.operators.relational import (
    join_rollups,
    filter_by_keys,
    melt,
    select_existing,
    get_common_columns,
)
from riskloom.operators.reports import PROFILE_COLUMNS
from riskloom.operators.rollup import rollup
from riskloom.operators.scoring import is_high_risk
from riskloom.plans.evaluation import compute_form_scores
from riskloom.plans.exploration import AGE_BANDS
from riskloom.schema import CLIENT_ID, LABEL, LOAN_ID, get_string_columns
from riskloom.sources.tables import Tables, read_table


def _select_application_columns(
    spark: SparkSession, data_dir: str, columns: dict[str, Column]
) -> DataFrame:
    aliased_columns = (column.alias(name) for name, column in columns.items())
    return stacked_applications(spark, data_dir).select(
        "split", CLIENT_ID, *aliased_columns
    )


def stacked_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the train and test applications."""
    return application.union_applications(Tables(spark, data_dir))


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the split, the available client profile columns and the label from all applications."""
    return select_existing(
        stacked_applications(spark, data_dir), ["split", *PROFILE_COLUMNS, LABEL]
    )


def aligned_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restrict the training applications to the label and the columns available at scoring time."""
    tables = Tables(spark, data_dir)
    train_df = tables["application_train"]
    test_df = tables["application_test"]
    return select_existing(
        train_df,
        [CLIENT_ID, LABEL, *get_common_columns(train_df, test_df, besides=[CLIENT_ID])],
    )


def employed_defaulters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return defaulters with a non-null ``ext_source_2`` and no sentinel in ``days_employed``."""
    train_df = read_table(spark, data_dir, "application_train")
    condition = (
        (col(LABEL) == 1)
        & ~is_sentinel("days_employed")
        & col("ext_source_2").isNotNull()
    )
    return train_df.filter(condition).select(CLIENT_ID, "days_employed", "ext_source_2")


def high_risk_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw profiles of clients that the form models score as high risk."""
    return select_existing(
        compute_form_scores(Tables(spark, data_dir)).filter(is_high_risk()),
        [*PROFILE_COLUMNS, LABEL],
    )


def get_profiles_by_id(spark: SparkSession, data_dir: str, ids: DataFrame) -> DataFrame:
    """Return the raw profiles of the applicants in ``ids``, which can be arbitrarily large."""
    return filter_by_keys(profile_columns(spark, data_dir), ids, CLIENT_ID)


def cleaned_employment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the ``days_employed`` sentinel with null and flag the affected rows."""
    cleaned_df = application.with_clean_employment(
        stacked_applications(spark, data_dir)
    )
    return cleaned_df.select("split", CLIENT_ID, "days_employed", "days_employed_anom")


def overdue_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an overdue flag to each monthly bureau record."""
    return read_table(spark, data_dir, "bureau_balance").withColumn(
        "status_dpd", history.overdue_month_flag()
    )


def burden_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's debt burden ratios from credit, income, annuity and goods price."""
    return _select_application_columns(
        spark, data_dir, application.debt_burden_ratios()
    )


def age_and_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's age and employment tenure in years."""
    year_columns = {
        "age_years": days_to_years("days_birth"),
        "employment_years": days_to_years(sentinel_to_null("days_employed")),
    }
    return _select_application_columns(spark, data_dir, year_columns)


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each applicant's age and reporting age band."""
    age = days_to_years("days_birth")
    return _select_application_columns(
        spark, data_dir, {"age_years": age, "band": assign_band(age, AGE_BANDS)}
    )


def external_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, standard deviation and minimum of each applicant's non-null external scores."""
    return _select_application_columns(
        spark, data_dir, application.external_score_summary()
    )


def external_score_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the products of each applicant's external scores."""
    return _select_application_columns(
        spark, data_dir, application.external_score_products()
    )


def document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents each applicant submitted."""
    applications_df = stacked_applications(spark, data_dir)
    document_count = application.document_count(applications_df.columns).alias(
        "document_count"
    )
    return applications_df.select("split", CLIENT_ID, document_count)


def encoded_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the training applications' string columns as the category codes used by the models."""
    train_df = read_table(spark, data_dir, "application_train")
    string_columns = get_string_columns(train_df.schema)
    return encode(
        train_df.select(CLIENT_ID, *string_columns),
        fit_dictionary(train_df, string_columns),
        string_columns,
    )


def clipped_card_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly card utilisation and days past due, clipped to the chart ranges."""
    return read_table(spark, data_dir, "credit_card_balance").select(
        LOAN_ID,
        "months_balance",
        clip(history.balance_limit_ratio(), 0.0, 2.0).alias("balance_limit_ratio"),
        clip("sk_dpd", upper=30).alias("sk_dpd"),
    )


def card_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate month counts, balance statistics and total drawings per card."""
    measures = {
        "months": stats.size(),
        "dated_months": stats.count("months_balance"),
        "amt_balance_min": stats.minimum("amt_balance"),
        "amt_balance_mean": stats.mean("amt_balance"),
        "amt_balance_max": stats.maximum("amt_balance"),
        "amt_drawings_sum": stats.total("amt_drawings_current"),
    }
    return rollup(read_table(spark, data_dir, "credit_card_balance"), LOAN_ID, measures)


def loans_with_card_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join previous applications to their card summaries."""
    loans_df = read_table(spark, data_dir, "previous_application")
    return join_rollups(
        loans_df.select(LOAN_ID, CLIENT_ID, "name_contract_type"),
        LOAN_ID,
        card_summaries(spark, data_dir),
    )


def application_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved, refused and canceled previous applications per client."""
    measures = {
        status.lower(): stats.count_equal("name_contract_status", status)
        for status in ("Approved", "Refused", "Canceled")
    }
    return rollup(
        read_table(spark, data_dir, "previous_application"), CLIENT_ID, measures
    )


def refusal_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw refusal rate of each client's previous applications."""
    measures = {
        "refused_ratio": stats.fraction_equal("name_contract_status", "Refused")
    }
    return rollup(
        read_table(spark, data_dir, "previous_application"), CLIENT_ID, measures
    )


def labelled_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and late payment ratio for each client in the training set."""
    tables = Tables(spark, data_dir)
    return history.with_behaviour_metrics(
        tables["application_train"].select(CLIENT_ID, LABEL), tables, "late_ratio"
    )


def external_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ROC AUC for each external score and their mean, treating lower scores as higher risk."""
    train_df = read_table(spark, data_dir, "application_train")
    enriched_df = train_df.withColumns(application.external_score_summary())
    scores_df = melt(
        enriched_df, [*EXTERNAL_SCORES, "ext_source_mean"], [LABEL], name="feature"
    )
    return roc_auc(
        scores_df.withColumn("risk", -col("value")), "risk", LABEL, ["feature"]
    )
