"""Test that streaming jobs match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from riskloom.plans.features_sql import INSTALLMENT_FEATURES_SQL
from riskloom.sources.keyed_table import KeyedTable
from riskloom.streaming import history, history_sql, intake, intake_sql
from tests.made_up import generate_edge_case_tables, write_tables, write_rows
from tests.support import assert_matches_sql, collect_sorted_tuples

INJECTED_FAILURE_MESSAGE = "stopped for the test"
STREAMING_JOBS = {
    history.stream_installment_features: (
        "installments_payments",
        INSTALLMENT_FEATURES_SQL,
    ),
    history.stream_bureau_delinquency: (
        "bureau_balance",
        history_sql.BUREAU_DELINQUENCY_SQL,
    ),
    history.stream_monthly_pos_delinquency: (
        "pos_cash_balance",
        history_sql.MONTHLY_POS_DELINQUENCY_SQL,
    ),
    history.stream_latest_card_state: (
        "credit_card_balance",
        history_sql.LATEST_CARD_STATE_SQL,
    ),
    intake.stream_application_scoring: (
        "application_files",
        intake_sql.LATEST_APPLICATION_SCORES_SQL,
    ),
    intake.stream_daily_intake: ("application_files", intake_sql.DAILY_INTAKE_SQL),
}


def _make_failing_upsert(fail_at_version: int, fail_after_write: bool):
    original_upsert = KeyedTable.upsert

    def failing_upsert(table, df, version):
        if version != fail_at_version or fail_after_write:
            original_upsert(table, df, version)
        if version == fail_at_version:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    return failing_upsert


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_stream_output_is_exactly_once_across_restarts(
    spark, tmp_path, monkeypatch, job
):
    source_table, reference_sql = STREAMING_JOBS[job]
    tables = generate_edge_case_tables()
    rows = tables.pop(source_table)
    random.Random(1).shuffle(rows)
    data_path = tmp_path / "data"
    output_dir = str(tmp_path / "output")
    data_dir = write_tables(data_path, tables)
    for part in range(3):
        write_rows(data_path, source_table, rows[part::4], f"part-{part}")

    for version, fail_after_write in ((2, True), (3, False)):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match=INJECTED_FAILURE_MESSAGE
        ):
            patch.setattr(
                KeyedTable, "upsert", _make_failing_upsert(version, fail_after_write)
            )
            job(spark, data_dir, output_dir, files_per_batch=1)

    write_rows(data_path, source_table, rows[3::4], "late")
    assert_matches_sql(
        job(spark, data_dir, output_dir, files_per_batch=1), reference_sql, data_dir
    )
    assert_matches_sql(job(spark, data_dir, output_dir), reference_sql, data_dir)


@pytest.mark.parametrize("job", STREAMING_JOBS, ids=lambda job: job.__name__)
def test_stream_without_input_files_returns_empty_table(spark, tmp_path, job):
    source_table, _ = STREAMING_JOBS[job]
    static_tables = {
        name: rows
        for name, rows in generate_edge_case_tables().items()
        if name != source_table
    }
    data_dir = write_tables(tmp_path, static_tables)
    (tmp_path / f"{source_table}.parquet").mkdir()
    assert job(spark, data_dir).count() == 0


def test_micro_batch_writes_only_changed_clients(spark, tmp_path):
    output_dir = tmp_path / "output"
    for part, client_ids in enumerate([(1, 2, 3), (2,)]):
        payments = [
            {"sk_id_prev": 1, "sk_id_curr": client_id} for client_id in client_ids
        ]
        write_rows(tmp_path, "installments_payments", payments, f"part-{part}")
        history.stream_installment_features(spark, str(tmp_path), str(output_dir))
    second_batch_df = spark.read.parquet(
        str(output_dir / "installment_features" / "0000000002-changes")
    )
    assert collect_sorted_tuples(
        second_batch_df.select("sk_id_curr", "inst_count")
    ) == [(2, 2)]
