"""Streaming jobs that incrementally update features and monitoring tables from the history tables.

History can be restated years later and late rows must not be dropped, so there is no watermark.
State is one small row per client, credit, card or month; it does not grow with the input row count.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from riskloom.features import history
from riskloom.functions.columns import flag
from riskloom.operators.relational import broadcast_if_small, get_latest_per_key
from riskloom.operators.rollup import count_equal, maximum, mean, rollup, size, total
from riskloom.schema import CLIENT_ID, CREDIT_ID, LOAN_ID
from riskloom.sources.storage import checkpoint
from riskloom.sources.tables import read_table
from riskloom.streaming.runner import StreamJob

# Sort key for a card's snapshots; the snapshot that sorts highest is the current state.
CARD_STATE_ORDER = (
    "months_balance",
    "sk_dpd",
    "amt_balance",
    "amt_credit_limit_actual",
    CLIENT_ID,
)


def stream_installment_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each client's repayment features, using the batch job's aggregation."""
    job = StreamJob(spark, data_dir, output_dir, files_per_batch)
    features = history.aggregate_installments(job.source("installments_payments"))
    return job.maintain("installment_features", CLIENT_ID, features)


def join_client_ids(credits: DataFrame, bureau: DataFrame) -> DataFrame:
    """Inner join a batch of credits to their client IDs, broadcasting small batches to avoid a shuffle.

    The size check also fully evaluates the batch, which Spark needs in order to update its state store.
    """
    return broadcast_if_small(credits).join(
        bureau.select(CREDIT_ID, CLIENT_ID).dropna(), CREDIT_ID
    )


def stream_bureau_delinquency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each client's bureau delinquency features as monthly reports arrive.

    The stream aggregates per credit, so each changed credit is joined to its client once. Client
    totals are then updated by adding the credit's new values and retracting its previous ones. The
    client's other credits are not reprocessed, however many there are.
    """
    job = StreamJob(spark, data_dir, output_dir, files_per_batch)
    credit_table = job.table("credits", CREDIT_ID)
    client_table = job.table("bureau_delinquency", CLIENT_ID)
    credit_measures = {"months": size(), "overdue": total(history.overdue_month_flag())}
    # Use a decimal so that retracting a share leaves no floating-point error in the sum.
    overdue_share = (col("overdue") / col("months")).cast("decimal(38, 20)")
    sign = col("sign")
    client_measures = {
        "reported_credits": total(sign),
        "month_rows": total(sign * col("months")),
        "bureau_bb_dpd_sum": total(sign * col("overdue")),
        "overdue_shares": total(
            when(sign > 0, overdue_share).otherwise(-overdue_share)
        ),
    }

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        updated_df = checkpoint(
            join_client_ids(batch_df, read_table(spark, data_dir, "bureau"))
        )
        previous_df = (
            updated_df.limit(0)
            if credit_table.last_version() is None
            else credit_table.read(only=updated_df)
        )
        deltas_df = updated_df.withColumn("sign", lit(1)).union(
            previous_df.withColumn("sign", lit(-1))
        )
        # Commit clients first, so a retry after a failure between the writes won't need the previous values.
        client_table.accumulate(deltas_df, client_measures, batch_number)
        credit_table.upsert(updated_df, batch_number)

    totals_df = job.drain(
        rollup(job.source("bureau_balance"), CREDIT_ID, credit_measures),
        client_table,
        process_batch,
    )
    mean_share = col("overdue_shares").cast("double") / col("reported_credits")
    reported_clients = totals_df.filter(col("reported_credits") > 0)
    return reported_clients.withColumn("bureau_bb_dpd_mean", mean_share).drop(
        "overdue_shares"
    )


def stream_monthly_pos_delinquency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain days-past-due metrics for point-of-sale and cash loans, by month before application."""
    job = StreamJob(spark, data_dir, output_dir, files_per_batch)
    overdue_flag = flag(col("sk_dpd") > 0)
    measures = {
        "row_count": size(),
        "active_rows": count_equal("name_contract_status", "Active"),
        "overdue_rows": total(overdue_flag),
        "overdue_share": mean(overdue_flag),
        "dpd_mean": mean("sk_dpd"),
        "dpd_max": maximum("sk_dpd"),
    }
    monthly_metrics = rollup(job.source("pos_cash_balance"), "months_balance", measures)
    return job.maintain("monthly_delinquency", "months_balance", monthly_metrics)


def stream_latest_card_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each card's latest balance, utilization and days past due, handling out-of-order months."""
    job = StreamJob(spark, data_dir, output_dir, files_per_batch)
    snapshots = job.source("credit_card_balance").filter(
        col("months_balance").isNotNull()
    )
    latest_df = get_latest_per_key(
        snapshots.select(LOAN_ID, CLIENT_ID, *CARD_STATE_ORDER[:-1]),
        LOAN_ID,
        CARD_STATE_ORDER,
    )
    return job.maintain(
        "card_state",
        LOAN_ID,
        latest_df.withColumn("balance_limit_ratio", history.balance_limit_ratio()),
    )
