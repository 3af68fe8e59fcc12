"""Test CSV I/O, delivery ingestion, and writing and overwriting outputs. All records are synthetic."""

from datetime import datetime
from types import SimpleNamespace

import pytest

from riskloom.operators.relational import create_literal_df
from riskloom.plans import intake, intake_sql
from riskloom.plans.loading import load_dataset
from riskloom.schema import APPLICATION_SCHEMA, SOURCE_TABLES
from riskloom.sources import storage
from riskloom.sources.deliveries import (
    REJECTION_REASONS,
    accepted,
    get_compact_columns,
    parse_applications,
)
from riskloom.sources.keyed_table import KeyedTable
from riskloom.sources.tables import read_table
from tests.support import assert_matches_sql, create_source_df, collect_sorted_tuples


def test_loading_reports_every_missing_source(spark, tmp_path):
    for name in SOURCE_TABLES[:-2]:
        (tmp_path / f"{name}.csv").write_text("SK_ID_CURR\n")
    with pytest.raises(
        FileNotFoundError, match="credit_card_balance.csv, installments_payments.csv"
    ):
        load_dataset(spark, str(tmp_path), str(tmp_path / "data"))
    with pytest.raises(FileNotFoundError, match="Table bureau is absent"):
        read_table(spark, str(tmp_path), "bureau")


def test_parsing_assigns_first_matching_rejection_reason(spark):
    # Synthetic records, including deliberately invalid ones.
    expected_by_line = {
        '1e3," F, ""x"" ",7,whatever': (None, 7, 1000.0, ' F, "x" '),
        '"NULL",NA,+8,': (None, 8, None, None),
        '1,"F,7,x': ("malformed",),
        "1,F,7": ("malformed",),
        "many,F,N/A,x": ("missing_id",),
        "1 ,F,7,x": ("bad_number",),
        "1e999,F,7,x": ("bad_number",),
        "1,F,7.0,x": ("bad_number",),
    }
    body = "amt_credit,CODE_GENDER,Sk_Id_Curr,NOTES\r\n\r\n" + "\n".join(
        expected_by_line
    )
    delivery = {"file_id": 1, "received_at": datetime(2025, 1, 1), "body": body}
    files_df = create_source_df(spark, "application_files", [delivery])
    records = parse_applications(files_df).orderBy("line_no").collect()
    assert [(record.line_no, record.raw) for record in records] == list(
        enumerate(expected_by_line, 3)
    )
    for record, expected in zip(records, expected_by_line.values()):
        parsed = (
            record.rejection,
            record.sk_id_curr,
            record.amt_credit,
            record.code_gender,
        )
        assert parsed[: len(expected)] == expected


def test_ingest_stores_every_record_once_either_typed_or_quarantined(
    spark, awkward_data, tmp_path
):
    intake.application_csv_ingest(spark, awkward_data, str(tmp_path))
    valid_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("applications", "quarantine")
    )
    assert valid_df.select(APPLICATION_SCHEMA.names).schema == APPLICATION_SCHEMA
    assert quarantine_df.columns == ["file_id", "line_no", "raw", "reason"]
    audit_totals = intake.delivery_audit(spark, awkward_data).toPandas().sum()
    assert valid_df.count() == audit_totals.accepted
    assert dict(quarantine_df.groupBy("reason").count().collect()) == {
        reason: audit_totals[reason] for reason in REJECTION_REASONS
    }


def test_delivery_merge_is_order_independent_and_idempotent(
    spark, awkward_data, tmp_path
):
    files = read_table(spark, awkward_data, "application_files")
    accepted_df = accepted(storage.checkpoint(parse_applications(files)))
    pending = intake.PendingApplications(spark, str(tmp_path))
    pending.start(read_table(spark, awkward_data, "application_test"))
    for files in ("file_id >= 3", "file_id < 3", "file_id IN (0, 4)"):
        pending.merge(accepted_df.where(files))
    stored_df = pending.table.read().select(
        *get_compact_columns(), "change_kind", "file_id"
    )
    assert_matches_sql(stored_df, intake_sql.PENDING_APPLICATIONS_SQL, awkward_data)


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_write_table_refuses_to_overwrite_unrelated_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        storage.write_table(spark.range(1), str(tmp_path / target))
    assert [entry.name for entry in tmp_path.iterdir()] == ["notes.txt"]


def test_temp_path_uses_configured_checkpoint_dir(spark):
    assert storage.generate_temp_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_keyed_table_keeps_latest_rows_across_replays_and_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key", snapshot_every=3)
    expected = {}

    def create_df(values_by_key):
        return create_literal_df(spark, values_by_key.items(), "key int, value int")

    for version in range(1, 9):
        changes = {
            version % 3: None if version == 8 else version,
            10 + version: version,
        }
        table.upsert(create_df(changes), version)
        table.upsert(create_df({0: -1}), version)
        expected |= changes
    assert dict(collect_sorted_tuples(table.read())) == expected
    assert collect_sorted_tuples(table.read(only=create_df({1: 0, 99: 0}))) == [(1, 7)]
    assert len({path.rsplit("/", 2)[1] for path in table.read().inputFiles()}) == 2
    with pytest.raises(ValueError, match="too late"):
        table.upsert(create_df({}), 0)


def test_keyed_table_point_lookup_avoids_full_scan(spark, tmp_path):
    row_count = 1_000_003
    table = KeyedTable(spark, str(tmp_path), "key")
    table.upsert(
        spark.range(row_count, numPartitions=1).selectExpr(
            f"id * 7919 % {row_count} AS key", "-key AS value"
        ),
        1,
    )
    matched_df = table.read(
        only=create_literal_df(
            spark, [(5,), (None,), (999_000,), (5,), (-1,)], "key long"
        )
    )
    assert sorted(map(tuple, matched_df.collect())) == [(5, -5), (999_000, -999_000)]
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < row_count / 10
    for key_count in (0, 128, 129):
        keys_df = spark.range(key_count).selectExpr("id * 7000 AS key")
        assert collect_sorted_tuples(table.read(only=keys_df)) == [
            (n * 7000, n * -7000) for n in range(key_count)
        ]


def test_partially_written_upsert_is_ignored_and_can_be_retried(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    table.upsert(spark.range(2), 1)
    # Simulate a corrupt file left behind by an interrupted write.
    (tmp_path / "0000000002-changes").mkdir()
    (tmp_path / "0000000002-changes" / "part-00000.parquet").write_text("cut short")
    assert (table.last_version(), table.read().count()) == (1, 2)
    table.upsert(spark.range(1, 4), 2)
    assert collect_sorted_tuples(table.read()) == [(0,), (1,), (2,), (3,)]
