"""Data quality checks for referential integrity, grain, key coverage, outliers and drift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, hll_sketch_estimate, hll_union_agg, lit

from riskloom.operators.audit import find_duplicate_keys, audit_foreign_key
from riskloom.operators.drift import compute_column_drift
from riskloom.operators.relational import (
    get_common_columns,
    ensure_min_partitions,
    union_by_name,
    union_tagged,
)
from riskloom.operators.sketches import approx_percentiles, build_key_sketches
from riskloom.schema import CLIENT_ID, CREDIT_ID, HISTORY_TABLES, LOAN_ID, SOURCE_TABLES
from riskloom.sources.tables import Tables

# Foreign key columns of each child table.
FOREIGN_KEYS = {
    "bureau": (CLIENT_ID,),
    "bureau_balance": (CREDIT_ID,),
    "previous_application": (CLIENT_ID,),
    "pos_cash_balance": (CLIENT_ID, LOAN_ID),
    "credit_card_balance": (CLIENT_ID, LOAN_ID),
    "installments_payments": (CLIENT_ID, LOAN_ID),
}
# Tables expected to have one row per loan and month, mapped to their loan key column.
MONTHLY_TABLES = {
    "bureau_balance": CREDIT_ID,
    "pos_cash_balance": LOAN_ID,
    "credit_card_balance": LOAN_ID,
}
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each foreign key for nulls, orphan rows, unreferenced parent rows and key skew."""
    tables = Tables(spark, data_dir)
    parent_tables = {
        CLIENT_ID: tables["application_train"]
        .select(CLIENT_ID)
        .union(tables["application_test"].select(CLIENT_ID)),
        CREDIT_ID: tables["bureau"],
        LOAN_ID: tables["previous_application"],
    }
    audits = {
        name: union_tagged(
            "key_column",
            {
                key: audit_foreign_key(tables[name], parent_tables[key], key)
                for key in keys
            },
        )
        for name, keys in FOREIGN_KEYS.items()
    }
    return union_tagged("child_table", audits)


def history_grain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (loan, month) keys and report whether their rows are identical or conflicting."""
    tables = Tables(spark, data_dir)
    audits = {
        name: find_duplicate_keys(
            tables[name], [key, "months_balance"]
        ).withColumnRenamed(key, "loan_id")
        for name, key in MONTHLY_TABLES.items()
    }
    return union_tagged("table_name", audits)


def approx_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct client, loan and credit counts per table and across all tables (``all``)."""
    tables = Tables(spark, data_dir)
    sketches_df = union_by_name(
        build_key_sketches(
            tables[name],
            [
                key
                for key in (CLIENT_ID, LOAN_ID, CREDIT_ID)
                if key in tables[name].columns
            ],
        ).withColumn("table_name", explode(lit([name, "all"])))
        for name in SOURCE_TABLES
    )
    return sketches_df.groupBy("table_name", "key_column").agg(
        F.sum("key_rows").alias("key_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the history tables' amount columns, to choose clipping bounds and detect outliers."""
    tables = Tables(spark, data_dir)
    percentiles = {
        name: approx_percentiles(tables[name], amount_columns, PERCENTILES)
        for name in HISTORY_TABLES
        if (
            amount_columns := [
                column for column in tables[name].columns if column.startswith("amt_")
            ]
        )
    }
    return union_tagged("table_name", percentiles)


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-column distribution drift between the training and test applications."""
    tables = Tables(spark, data_dir)
    train_df = tables["application_train"]
    test_df = tables["application_test"]
    return compute_column_drift(
        ensure_min_partitions(train_df),
        test_df,
        get_common_columns(train_df, test_df, besides=[CLIENT_ID]),
    )
