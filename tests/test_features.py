"""Test aggregations and the feature matrix against hand-computed values to catch bugs the reference SQL may share."""

import json

from pyspark.sql.functions import concat, lit, raise_error

from riskloom.features import history
from riskloom.features.matrix import build_matrices
from riskloom.plans import features, features_sql
from riskloom.schema import HISTORY_TABLES
from riskloom.sources.tables import Tables, read_table, table_path
from tests.made_up import make_sparse_tables, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_source_df,
    collect_sorted_tuples,
)


def test_all_null_values_aggregate_to_zero_sum_and_null_mean(spark):
    bureau_df = create_source_df(
        spark,
        "bureau",
        [{"sk_id_bureau": bureau_id, "sk_id_curr": 1} for bureau_id in (1, 2)],
    )
    row = history.aggregate_bureau(
        bureau_df, create_source_df(spark, "bureau_balance", [])
    ).first()
    assert (row.bureau_amt_credit_debt_sum, row.bureau_amt_credit_debt_mean) == (
        0,
        None,
    )
    assert (row.bureau_bb_dpd_sum, row.bureau_bb_dpd_mean, row.bureau_loan_count) == (
        0,
        None,
        2,
    )


def test_bureau_delinquency_is_averaged_over_credits_not_months(spark):
    bureau_df = create_source_df(
        spark,
        "bureau",
        [{"sk_id_bureau": bureau_id, "sk_id_curr": 1} for bureau_id in (1, 2, 3)],
    )
    statuses = [(1, "1"), (1, "0"), (1, "C"), (1, None), (2, "2"), (9, "5")]
    balance_df = create_source_df(
        spark,
        "bureau_balance",
        [
            {"sk_id_bureau": bureau_id, "status": status}
            for bureau_id, status in statuses
        ],
    )
    row = history.aggregate_bureau(bureau_df, balance_df).first()
    assert (row.bureau_bb_dpd_mean, row.bureau_bb_dpd_sum) == (0.625, 2)


def test_missed_payment_has_null_days_past_due_and_is_not_flagged_late(spark):
    installment = {"sk_id_prev": 1, "sk_id_curr": 1, "days_instalment": -10.0}
    rows = [installment | {"days_entry_payment": day} for day in (-4.0, -12.0, None)]
    row = history.aggregate_installments(
        create_source_df(spark, "installments_payments", rows)
    ).first()
    assert (
        row.inst_days_past_due_mean,
        row.inst_late_payment_mean,
        row.inst_count,
    ) == (3, 1 / 3, 3)


def test_sentinel_is_replaced_with_null_only_in_days_decision(spark):
    base_row = {"sk_id_curr": 1, "days_decision": 365243.0, "days_first_due": 365243.0}
    rows = [
        base_row | {"sk_id_prev": 1, "name_contract_status": "Refused"},
        base_row | {"sk_id_prev": 2},
    ]
    row = history.aggregate_previous_applications(
        create_source_df(spark, "previous_application", rows)
    ).first()
    assert (row.prev_days_decision_mean, row.prev_days_first_due_mean) == (None, 365243)
    assert row.prev_refused_ratio == 1 / 3


def test_feature_matrix_build_writes_named_columns_and_shapes(
    spark, awkward_data, tmp_path
):
    features.feature_matrix_build(spark, awkward_data, str(tmp_path))
    train_df, test_df = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("train_matrix", "test_matrix")
    )
    assert test_df.columns == [name for name in train_df.columns if name != "target"]
    assert "string" not in dict(train_df.dtypes).values()
    assert json.loads((tmp_path / "shapes.json").read_text()) == {
        "train_matrix": {"rows": 120, "columns": 210},
        "test_matrix": {"rows": 20, "columns": 209},
    }


def test_unknown_application_columns_pass_through(spark, barren_data, tmp_path):
    data_dir = write_tables(
        tmp_path, {name: make_sparse_tables()[name] for name in HISTORY_TABLES}
    )
    shared_columns = {
        "branch.name": concat(lit("b"), "sk_id_curr"),
        "flag_document_99": lit(1),
    }
    for name, table_columns in {
        "application_train": {"train_only": lit(2.5)},
        "application_test": {},
    }.items():
        read_table(spark, barren_data, name).withColumns(
            shared_columns | table_columns
        ).write.parquet(table_path(data_dir, name))

    matrices = build_matrices(Tables(spark, data_dir))
    result_df = matrices.train.selectExpr(
        "`branch.name` AS code", "train_only", "document_count", "inst_count"
    )
    assert collect_sorted_tuples(result_df) == [
        (code, 2.5, 1, None) for code in range(3)
    ]
    assert "branch.name" in matrices.features
    assert "train_only" not in matrices.aligned().train.columns


def test_prefiltering_history_preserves_client_features(spark, awkward_data):
    tables = Tables(spark, awkward_data)
    clients_df = tables["application_test"]
    filtered_tables = history.prefilter_history(clients_df, tables)
    assert all(
        0 < filtered_tables[name].count() < tables[name].count()
        for name in HISTORY_TABLES
    )
    assert_same_rows(
        *(
            history.build_history_features(clients_df, source).toArrow()
            for source in (filtered_tables, tables)
        )
    )


def test_incremental_merge_skips_already_merged_loads(spark, awkward_data, tmp_path):
    loads = features.split_into_monthly_loads(
        read_table(spark, awkward_data, "pos_cash_balance")
    )
    features.merge_pos_loads(spark, {1: loads[1], 2: loads[2]}, str(tmp_path))
    unreadable_df = loads[1].withColumn(
        "sk_dpd", raise_error(lit("read again")).cast("int")
    )
    for _ in range(2):
        merged_df = features.merge_pos_loads(
            spark, {1: unreadable_df, 2: unreadable_df, 3: loads[3]}, str(tmp_path)
        )
        assert_matches_sql(
            merged_df, features_sql.INCREMENTAL_POS_FEATURES_SQL, awkward_data
        )
