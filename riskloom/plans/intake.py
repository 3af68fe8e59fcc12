"""Jobs that ingest, audit, upsert and score newly delivered applications."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    inline,
    size,
    when,
)

from riskloom.features.application import with_application_features
from riskloom.features.history import build_history_features, prefilter_history
from riskloom.functions.columns import flag, literal_array
from riskloom.functions.trees import Model, get_split_features
from riskloom.operators.encoding import UNKNOWN_CODE, encode
from riskloom.operators.relational import (
    join_rollup_salted,
    get_latest_per_key,
    select_existing,
)
from riskloom.operators.scoring import (
    predict_margin,
    predict_mean_score,
    risk_label,
    with_score,
)
from riskloom.operators.type_inference import infer_types
from riskloom.schema import APPLICATION_SCHEMA, CLIENT_ID, get_string_columns
from riskloom.session import run_concurrently
from riskloom.sources.deliveries import (
    ARRIVAL_ORDER,
    REJECTION_REASONS,
    accepted,
    get_compact_columns,
    parse_header,
    parse_applications,
    get_rejected_records,
    split_records,
)
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.models import FULL_MODEL, load_models
from riskloom.sources.run_folder import RunFolder
from riskloom.sources.storage import (
    checkpoint,
    join_path,
    generate_temp_path,
    store_table,
    write_table,
)
from riskloom.sources.tables import Tables, read_table

RECORD_ID = ("file_id", "line_no")


def ingest_files(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse files once, quarantine the rejected records and return the accepted ones."""
    raw_if_rejected = when(col("rejection").isNotNull(), col("raw"))
    parsed_df = checkpoint(parse_applications(files).withColumn("raw", raw_if_rejected))
    write_table(get_rejected_records(parsed_df), quarantine_path)
    return accepted(parsed_df)


def application_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write accepted records to the typed ``applications`` table and rejected ones to ``quarantine``."""
    output_dir = output_dir or generate_temp_path(spark, "ingest")
    accepted_df = ingest_files(
        read_table(spark, data_dir, "application_files"),
        join_path(output_dir, "quarantine"),
    )
    stored_df = store_table(accepted_df, join_path(output_dir, "applications"))
    return stored_df.select("file_id", "line_no", *get_compact_columns())


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivered file's missing and unknown columns, and its records by validation outcome."""
    files_df = read_table(spark, data_dir, "application_files")
    expected_columns = literal_array(APPLICATION_SCHEMA.names)
    header_stats_df = files_df.withColumn("header", parse_header()).select(
        "file_id",
        size(array_except(expected_columns, "header")).alias("absent_columns"),
        size(array_except("header", expected_columns)).alias("unknown_columns"),
    )
    outcome_counts_df = (
        parse_applications(files_df)
        .groupBy("file_id")
        .agg(
            count("*").alias("records"),
            *(
                count_if(col("rejection") == reason).alias(reason)
                for reason in REJECTION_REASONS
            ),
            count_if(col("rejection").isNull()).alias("accepted"),
        )
    )
    return header_stats_df.join(outcome_counts_df, "file_id", "left").fillna(0)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered column's type from its raw values and return it with supporting counts."""
    files_df = read_table(spark, data_dir, "application_files")
    columns_df = files_df.select(explode(parse_header()).alias("column_name"))
    fields_df = split_records(files_df, names=col("header")).select(
        inline(arrays_zip("names", "fields")).alias("column_name", "text")
    )
    return infer_types(
        fields_df, columns_df.groupBy("column_name").agg(count("*").alias("files"))
    )


class PendingApplications:
    """Table of applications awaiting scoring, maintained by upserting delivered records.

    Rows carry their source metadata, and the most recently received record takes precedence.
    Merges are therefore idempotent and independent of file order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, CLIENT_ID, newest_by=ARRIVAL_ORDER)

    def start(self, applications_df: DataFrame) -> None:
        """Write the initial snapshot unless the table is already initialized."""
        initial_df = applications_df.selectExpr(
            *APPLICATION_SCHEMA.names,
            "CAST(NULL AS TIMESTAMP_NTZ) AS received_at",
            "bigint(NULL) AS file_id",
            "int(NULL) AS line_no",
            "'kept' AS change_kind",
        )
        self.table.upsert(initial_df, version=0)

    def merge(self, records_df: DataFrame) -> None:
        """Upsert each applicant's latest accepted record, replacing the entire row on a match."""
        latest_df = get_latest_per_key(records_df, CLIENT_ID, ARRIVAL_ORDER)
        existing_df = self.table.read(only=records_df).select(
            CLIENT_ID, col("change_kind").alias("so_far")
        )
        change_kind = when(col("so_far") != "inserted", "replaced").otherwise(
            "inserted"
        )
        changes_df = latest_df.join(existing_df, CLIENT_ID, "left").withColumn(
            "change_kind", change_kind
        )
        self.table.upsert(changes_df.drop("so_far"), self.table.last_version() + 1)


def application_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert new and amended applications into the unlabelled set and return the stored result."""
    output_dir = output_dir or generate_temp_path(spark, "pending")
    tables = Tables(spark, data_dir)
    pending = PendingApplications(spark, join_path(output_dir, "applications"))
    _, accepted_df = run_concurrently(
        spark,
        lambda: pending.start(tables["application_test"]),
        lambda: ingest_files(
            tables["application_files"], join_path(output_dir, "quarantine")
        ),
    )
    pending.merge(accepted_df)
    return pending.table.read().select(*get_compact_columns(), "change_kind", "file_id")


def _with_model_inputs(
    records_df: DataFrame, tables: Tables, models: Sequence[Model], *keep: str
) -> DataFrame:
    """Return the ID and ``keep`` columns with the form and history features that the models split on."""
    required_columns = [*RECORD_ID, CLIENT_ID, *keep, *get_split_features(models)]
    forms_df = select_existing(with_application_features(records_df), required_columns)
    clients_df = records_df.select(CLIENT_ID).distinct()
    history_df = select_existing(
        build_history_features(clients_df, prefilter_history(clients_df, tables)),
        required_columns,
    )
    return join_rollup_salted(forms_df, CLIENT_ID, history_df, RECORD_ID)


def score_records(
    records_df: DataFrame, tables: Tables, models: Sequence[Model]
) -> DataFrame:
    """Return each accepted record's mean score across models that take the feature matrix as input."""
    features_df = _with_model_inputs(records_df, tables, models)
    scores_df = features_df.select(
        *RECORD_ID, CLIENT_ID, predict_mean_score(models).alias("score")
    )
    return scores_df.withColumn("risk_label", risk_label())


def score_new_applications(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score every accepted record with the saved models that use history features, without retraining."""
    output_dir = output_dir or generate_temp_path(spark, "new-scores")
    tables = Tables(spark, data_dir)
    accepted_df, models = run_concurrently(
        spark,
        lambda: ingest_files(
            tables["application_files"], join_path(output_dir, "quarantine")
        ),
        lambda: list(load_models(tables["model_trees"], FULL_MODEL).values()),
    )
    return store_table(
        score_records(accepted_df, tables, models), join_path(output_dir, "scores")
    )


def score_deliveries(
    spark: SparkSession, data_dir: str, run_dir: str, output_dir: str
) -> DataFrame:
    """Score every accepted record with the model and category dictionary of a training run.

    ``unseen_categories`` counts a record's non-null categorical values that are missing from the
    dictionary, which can indicate drift.
    """
    tables = Tables(spark, data_dir)
    run = RunFolder(spark, run_dir)
    run.require("model", "model.json", "dictionary")
    run.require_finished()
    model = run.load_model()
    dictionary_df = run.load("dictionary")
    accepted_df = ingest_files(
        tables["application_files"], join_path(output_dir, "quarantine")
    )
    string_columns = get_string_columns(APPLICATION_SCHEMA)
    null_count = sum(flag(col(name).isNull()) for name in string_columns)
    unknown_count = sum(flag(col(name) == UNKNOWN_CODE) for name in string_columns)
    encoded_df = encode(
        accepted_df.withColumn("blanks", null_count),
        dictionary_df,
        string_columns,
        RECORD_ID,
    )
    encoded_df = encoded_df.withColumn(
        "unseen_categories", unknown_count - col("blanks")
    )
    features_df = _with_model_inputs(
        encoded_df, tables, [model.trees], "unseen_categories"
    )
    scores_df = with_score(features_df, predict_margin(model.trees)).select(
        *RECORD_ID,
        CLIENT_ID,
        "margin",
        "score",
        risk_label().alias("risk_label"),
        "unseen_categories",
    )
    return store_table(scores_df, join_path(output_dir, "scores"))
