"""Tests for the table grain (duplicate key) audit, using synthetic monthly loan records."""

from riskloom.operators import audit
from tests.support import get_physical_plan, collect_sorted_tuples


def test_repartitions_based_on_row_count_before_aggregating(spark, monkeypatch):
    monkeypatch.setattr(audit, "GRAIN_ROWS_PER_TASK", 10, raising=False)
    num_partitions = spark.sparkContext.defaultParallelism + 29
    monthly_df = spark.range(10 * num_partitions).selectExpr(
        "greatest(id, 2) AS loan", "id % 2 AS status"
    )
    duplicates_df = audit.find_duplicate_keys(monthly_df, ["loan"])
    _, repartition_match, upstream_plan = get_physical_plan(duplicates_df).partition(
        f", {num_partitions}), REPARTITION_BY_NUM"
    )
    assert repartition_match and "Aggregate" not in upstream_plan
    assert collect_sorted_tuples(duplicates_df) == [(2, 3, 2)]


def test_equal_values_count_as_one_version_across_partitions(spark):
    monthly_df = spark.sql(
        "SELECT 1 AS loan, double(col) AS x FROM explode(array('0', '-0.0', 'NaN', 'NaN', NULL, NULL))"
    )
    assert collect_sorted_tuples(audit.find_duplicate_keys(monthly_df, ["loan"])) == [
        (1, 6, 3)
    ]
