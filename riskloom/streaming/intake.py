"""Streaming jobs that update scores and intake metrics as branches deliver application files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskloom.operators.relational import get_latest_per_key, union_by_name
from riskloom.operators.rollup import count, count_equal, rollup, total
from riskloom.operators.scoring import predict_mean_score, risk_label
from riskloom.plans.intake import ingest_files
from riskloom.schema import CLIENT_ID
from riskloom.sources.deliveries import ARRIVAL_ORDER, parse_applications
from riskloom.sources.models import FORM_MODEL, load_models
from riskloom.sources.storage import join_path
from riskloom.sources.tables import read_table
from riskloom.streaming.runner import StreamJob


def stream_application_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally score each applicant's latest record with the saved application form models.

    The target table resolves upsert conflicts by arrival order, so the stream is stateless and a
    late file never overwrites a newer record.
    """
    job = StreamJob(spark, data_dir, output_dir, files_per_batch)
    score_table = job.table("scores", CLIENT_ID, newest_by=ARRIVAL_ORDER)
    models = load_models(read_table(spark, data_dir, "model_trees"), FORM_MODEL)
    score = predict_mean_score(list(models.values())).alias("score")

    def process_batch(files: DataFrame, batch_number: int) -> None:
        if not score_table.has(batch_number):
            records = ingest_files(
                files, join_path(job.output_dir, "quarantine", f"batch={batch_number}")
            )
            latest_df = get_latest_per_key(records, CLIENT_ID, ARRIVAL_ORDER)
            score_table.upsert(
                latest_df.select(CLIENT_ID, *ARRIVAL_ORDER, score), batch_number
            )

    scores_df = job.drain(job.source("application_files"), score_table, process_batch)
    return scores_df.select(
        CLIENT_ID, "file_id", "line_no", "score", risk_label().alias("risk_label")
    )


def stream_daily_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily totals of files, accepted and rejected records, and requested credit.

    Files are grouped by received date however late they are logged, so daily totals are never final.
    """
    job = StreamJob(spark, data_dir, output_dir, files_per_batch)
    files = job.source("application_files")
    records = parse_applications(files).select(
        "received_at", col("rejection").isNull().alias("is_accepted"), "amt_credit"
    )
    events = union_by_name([files.select("received_at", "file_id"), records])
    measures = {
        "files": count("file_id"),
        "accepted": count_equal("is_accepted", True),
        "rejected": count_equal("is_accepted", False),
        "amt_credit_sum": total(when(col("is_accepted"), col("amt_credit"))),
    }
    dated_events = events.withColumn("received_date", col("received_at").cast("date"))
    return job.maintain(
        "daily_intake", "received_date", rollup(dated_events, "received_date", measures)
    )
