"""The feature engineering job, with each stage also available as a standalone table."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from riskloom.features import history
from riskloom.features.application import union_applications, with_application_features
from riskloom.features.matrix import Matrices, build_matrices
from riskloom.features.trends import RECENT_FROM_MONTH, with_delinquency_trends
from riskloom.functions.columns import double_array
from riskloom.operators.encoding import encode, fit_dictionary
from riskloom.operators.profiling import get_table_shapes
from riskloom.operators.relational import join_rollups
from riskloom.operators.rollup import finalize_rollup, maximum, rollup, size, total
from riskloom.operators.sampling import fold_by_id
from riskloom.operators.target_encoding import (
    SMOOTHING,
    encode_by_target,
    fit_target_rates,
)
from riskloom.schema import CLIENT_ID, LABEL, LOAN_ID, get_string_columns
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.run_folder import RunFolder
from riskloom.sources.storage import generate_temp_path
from riskloom.sources.tables import Tables, read_table

log = logging.getLogger(__name__)


def save_matrices(matrices: Matrices, run_folder: RunFolder) -> Matrices:
    """Write both matrices and the train dictionary, and return the saved copies."""
    saved_tables = run_folder.save_all(
        train_matrix=matrices.train,
        test_matrix=matrices.test,
        dictionary=matrices.dictionary,
    )
    return Matrices(*saved_tables.values())


def feature_matrix_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shared_codes: bool = False,
) -> DataFrame:
    """Write the ``train_matrix`` and ``test_matrix`` tables (one column per feature) and ``shapes.json``.

    Returns every application with its features as one array, read back from those tables.
    """
    run_folder = RunFolder(spark, output_dir)
    matrices = save_matrices(
        build_matrices(Tables(spark, data_dir), shared_codes), run_folder
    )
    shapes_df = get_table_shapes(
        {"train_matrix": matrices.train, "test_matrix": matrices.test}
    )
    report = {
        name: {"rows": row_count, "columns": column_count}
        for name, row_count, column_count in shapes_df.collect()
    }
    run_folder.save_json("shapes.json", report)
    log.info("Wrote the matrices %s to %s", report, run_folder.path)
    features = double_array(matrices.features).alias("features")
    return matrices.stacked().select("split", CLIENT_ID, LABEL, features)


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the train and test matrices (named columns), encoded with the train dictionary so codes match."""
    return build_matrices(Tables(spark, data_dir), shared_codes=True).stacked()


def application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned ``days_employed`` and 18 derived features for each application."""
    applications_df = union_applications(Tables(spark, data_dir))
    features_df = with_application_features(applications_df)
    derived_columns = features_df.columns[len(applications_df.columns) :]
    return features_df.select(
        "split", CLIENT_ID, LABEL, "days_employed", *derived_columns
    )


def payment_row_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its shortfall, days past due, late flag and payment ratio."""
    return history.with_payment_features(
        read_table(spark, data_dir, "installments_payments")
    )


def bureau_balance_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly bureau balances into five features per credit."""
    return history.aggregate_bureau_balance(
        read_table(spark, data_dir, "bureau_balance")
    )


def bureau_credit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bureau credit to its aggregated monthly balance features."""
    tables = Tables(spark, data_dir)
    return history.join_bureau_balance(tables["bureau"], tables["bureau_balance"])


def bureau_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credits with other lenders into 18 features per client."""
    tables = Tables(spark, data_dir)
    return history.aggregate_bureau(tables["bureau"], tables["bureau_balance"])


def previous_application_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate previous applications into 19 features per client."""
    return history.aggregate_previous_applications(
        read_table(spark, data_dir, "previous_application")
    )


def pos_cash_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate point-of-sale (POS) and cash loan balances into nine features per client."""
    return history.aggregate_pos_cash(read_table(spark, data_dir, "pos_cash_balance"))


def credit_card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate credit card balances into 11 features per client."""
    return history.aggregate_credit_card(
        read_table(spark, data_dir, "credit_card_balance")
    )


def installment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate installment payments into 13 features per client."""
    return history.aggregate_installments(
        read_table(spark, data_dir, "installments_payments")
    )


def previous_loan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly record counts, maximum days past due and payment totals for each previous loan."""
    tables = Tables(spark, data_dir)
    measures = {
        "pos_cash_balance": {"pos_rows": size(), "pos_dpd_max": maximum("sk_dpd")},
        "credit_card_balance": {"card_rows": size(), "card_dpd_max": maximum("sk_dpd")},
        "installments_payments": {
            "payment_rows": size(),
            "late_payments": total(history.late_payment_flag()),
            "amt_payment_sum": total("amt_payment"),
        },
    }
    loans_df = tables["previous_application"].select(
        LOAN_ID, CLIENT_ID, "name_contract_status"
    )
    return join_rollups(
        loans_df,
        LOAN_ID,
        *(rollup(tables[name], LOAN_ID, aggs) for name, aggs in measures.items()),
    )


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's row count and code per split, flagging whether the separately fitted codes match."""
    applications_df = union_applications(Tables(spark, data_dir))
    string_columns = get_string_columns(applications_df.drop("split").schema)
    dictionary_df = fit_dictionary(applications_df, string_columns, by=["split"])

    def get_split_value(split: str, column: str):
        return F.max(when(col("split") == split, col(column)))

    splits = ("train", "test")
    pivoted_df = dictionary_df.groupBy("column_name", "category").agg(
        *(
            coalesce(get_split_value(split, "row_count"), lit(0)).alias(f"{split}_rows")
            for split in splits
        ),
        *(get_split_value(split, "code").alias(f"{split}_code") for split in splits),
    )
    return pivoted_df.withColumn(
        "codes_agree", col("train_code").eqNullSafe(col("test_code"))
    )


def encode_with_train_dictionary(
    spark: SparkSession, data_dir: str, run_dir: str | None = None
) -> DataFrame:
    """Save the train dictionary, then use the saved copy to encode the test applications' string columns."""
    tables = Tables(spark, data_dir)
    run_folder = RunFolder(spark, run_dir)
    string_columns = get_string_columns(tables["application_test"].schema)
    run_folder.save(
        "dictionary", fit_dictionary(tables["application_train"], string_columns)
    )
    return encode(
        tables["application_test"].select(CLIENT_ID, *string_columns),
        run_folder.load("dictionary"),
        string_columns,
    )


def split_into_monthly_loads(
    balances_df: DataFrame, recent_months: int = 2
) -> dict[int, DataFrame]:
    """Split balances into loads numbered from 1: a backfill of older or undated rows, then one load per month."""
    month = col("months_balance")
    loads = [balances_df.filter(month.isNull() | (month < -recent_months))]
    loads += [
        balances_df.filter(month == -months_ago)
        for months_ago in range(recent_months, 1, -1)
    ]
    return dict(enumerate([*loads, balances_df.filter(month >= -1)], 1))


def merge_pos_loads(
    spark: SparkSession, loads: Mapping[int, DataFrame], path: str
) -> DataFrame:
    """Merge numbered POS/cash balance loads into the per-client feature table and return the features.

    The table stores sums and counts rather than means, so each load is merged without reprocessing
    earlier loads, and only the clients it contains are upserted. Loads already applied are not read.
    """
    table = KeyedTable(spark, path, CLIENT_ID)
    measures = {**history.pos_cash_measures(), "last_load": maximum("load")}
    for load_id, load_df in sorted(loads.items()):
        table.accumulate(load_df.withColumn("load", lit(load_id)), measures, load_id)
    return finalize_rollup(table.read(), CLIENT_ID, measures)


def incremental_pos_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the POS/cash balance features incrementally, simulating a monthly load schedule."""
    loads = split_into_monthly_loads(read_table(spark, data_dir, "pos_cash_balance"))
    return merge_pos_loads(
        spark, loads, output_dir or generate_temp_path(spark, "pos-features")
    )


def dpd_trend_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recent_from: int = RECENT_FROM_MONTH,
) -> DataFrame:
    """Write per-application delinquency trends (recent vs. older months) for credits, loans and cards."""
    tables = Tables(spark, data_dir)
    trends_df = with_delinquency_trends(
        union_applications(tables).select("split", CLIENT_ID), tables, recent_from
    )
    return RunFolder(spark, output_dir).save("dpd_trends", trends_df)


def target_encoding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    smoothing: float = SMOOTHING,
) -> DataFrame:
    """Replace each category with a smoothed default rate, computed out-of-fold to avoid target leakage.

    The rates are saved as ``target_encodings``, and all applications are encoded from that table.
    """
    tables = Tables(spark, data_dir)
    train_df = tables["application_train"].withColumn("fold", fold_by_id())
    string_columns = get_string_columns(train_df.schema)
    rates_df = RunFolder(spark, output_dir).save(
        "target_encodings", fit_target_rates(train_df, string_columns, LABEL, smoothing)
    )
    applications_df = union_applications(tables).withColumn(
        "fold", when(col("split") == "train", fold_by_id())
    )
    return encode_by_target(
        applications_df, rates_df, string_columns, ["split", CLIENT_ID, "fold"]
    )
