"""Test that approximate reports stay within their documented error bounds."""

import numpy as np
import pytest

from riskloom.plans import evaluation, evaluation_sql, quality
from riskloom.schema import SCHEMAS, SOURCE_TABLES
from tests.support import connect_duckdb, get_sample_data_dir


@pytest.fixture(params=["sample", "awkward_data", "barren_data"])
def data_dir(request) -> str:
    return (
        get_sample_data_dir("sf0.1")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )


def test_approx_distinct_key_counts_are_within_five_percent(spark, data_dir):
    estimates = quality.approx_key_counts(spark, data_dir).collect()
    conn = connect_duckdb(data_dir)
    assert (
        len({(row.table_name, row.key_column) for row in estimates})
        == len(estimates)
        == 16
    )
    for table, key, key_row_count, estimate in estimates:
        tables = [
            name
            for name in SOURCE_TABLES
            if table in (name, "all") and key in SCHEMAS[name].names
        ]
        keys_sql = " UNION ALL ".join(f"SELECT {key} FROM {name}" for name in tables)
        exact_counts = conn.sql(
            f"SELECT count({key}), count(DISTINCT {key}) FROM ({keys_sql})"
        )
        [(row_count, distinct_count)] = exact_counts.fetchall()
        assert key_row_count == row_count
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    estimates = quality.approx_amount_quantiles(spark, data_dir).toPandas()
    conn = connect_duckdb(data_dir)
    assert len(estimates) == 13 * 7
    for (table, column), group in estimates.sort_values("percentile_no").groupby(
        ["table_name", "column_name"]
    ):
        values = np.sort(
            conn.sql(f"SELECT {column} FROM {table}").df()[column].dropna()
        )
        assert set(group.value_count) == {len(values)}
        if not len(values):
            assert group.estimate.isna().all()
            continue
        min_rank = values.searchsorted(group.estimate) + 1
        max_rank = values.searchsorted(group.estimate, "right")
        target_rank = group.percentile_no * len(values) / 100
        tolerance = 0.001 * len(values) + 1
        assert group.estimate.is_monotonic_increasing
        assert (
            (min_rank <= max_rank)
            & (min_rank <= target_rank + tolerance)
            & (max_rank >= target_rank - tolerance)
        ).all()


def test_approx_auc_bounds_contain_exact_auc(spark, data_dir):
    exact_by_fold = {
        fold: metrics
        for fold, *metrics in connect_duckdb(data_dir)
        .sql(evaluation_sql.FOLD_AUC_SQL)
        .fetchall()
    }
    estimates = evaluation.approx_auc(spark, data_dir).collect()
    assert sorted(row.fold for row in estimates) == sorted(exact_by_fold)
    for row in estimates:
        positives, negatives, auc = exact_by_fold[row.fold]
        assert (row.positives, row.negatives) == (positives, negatives)
        if auc is None:
            assert row.auc_estimate is None
        else:
            assert row.auc_low <= auc <= row.auc_high <= row.auc_low + 0.002
