"""Shared test helpers for locating sample data, querying it with DuckDB and comparing rows."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.relational import create_literal_df
from riskloom.schema import SCHEMAS


def get_sample_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def create_source_df(
    spark: SparkSession, table_name: str, rows: list[dict]
) -> DataFrame:
    """Create a DataFrame with a source table's schema, filling missing columns with null."""
    return create_literal_df(
        spark,
        [list(map(row.get, SCHEMAS[table_name].names)) for row in rows],
        SCHEMAS[table_name],
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir) / f"{table_name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{file_pattern}')"
            )
    return connection


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(actual, dict) and isinstance(expected, dict):
        return actual.keys() == expected.keys() and all(
            _is_close(actual[key], expected[key]) for key in actual
        )
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    return type(actual) is type(expected) and actual == expected


def _sort_rows(table: pa.Table) -> list[dict]:
    """Sort rows by non-floating-point columns first, so that rounding errors cannot change the order."""
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).to_pylist()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order, with a tolerance of 1e-9 for doubles."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    for actual_item, expected_item in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_nested(actual_item.type)
            or actual_item.type == expected_item.type
        ), (actual_item, expected_item)
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_item, expected_item in zip(_sort_rows(actual), _sort_rows(expected)):
        mismatches = {
            name: (actual_item[name], expected_item[name])
            for name in actual_item
            if not _is_close(actual_item[name], expected_item[name])
        }
        assert not mismatches, (mismatches, actual_item)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    try:
        assert_same_rows(df.toArrow(), expected)
    except AssertionError as error:
        error.add_note(f"on the tables in {data_dir}")
        raise


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples, sorted by every column."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def pairwise_auc(scores, labels) -> float | None:
    """Compute AUC by brute force, comparing every positive-negative pair."""
    positives = [score for score, label in zip(scores, labels) if label == 1]
    negatives = [score for score, label in zip(scores, labels) if label == 0]
    if not positives or not negatives:
        return None
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
