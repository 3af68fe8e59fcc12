"""Tests for column expressions against hand-computed values, mainly where SQL's default null handling is unsuitable."""

import pytest
from pyspark.sql.functions import struct

from riskloom.functions import columns
from riskloom.functions.columns import Bands
from riskloom.operators.relational import create_literal_df
from riskloom.operators.scoring import predicted_class, risk_label
from riskloom.plans.exploration import AGE_BANDS


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, rows, schema="x double"):
        rows = [row if isinstance(row, tuple) else (row,) for row in rows]
        return [
            row[0]
            for row in create_literal_df(spark, rows, schema)
            .select(expression)
            .collect()
        ]

    return evaluate_expression


def test_smoothed_ratio_is_null_only_for_minus_one_or_null(evaluate):
    rows = [(10.0, 4.0), (10.0, 0.0), (10.0, -1.0), (10.0, None)]
    assert evaluate(columns.smoothed_ratio("a", "b"), rows, "a double, b double") == [
        2,
        10,
        None,
        None,
    ]


def test_clip_preserves_null(evaluate):
    assert evaluate(columns.clip("x", 0, 2), [-1.0, 1.0, 3.0, None]) == [0, 1, 2, None]
    assert evaluate(columns.clip("x", lower=0), [-1.0, 3.0, None]) == [0, 3, None]


def test_null_is_not_treated_as_sentinel(evaluate):
    days = [365243.0, -10.0, None]
    assert evaluate(columns.is_sentinel("x"), days) == [True, False, False]
    assert evaluate(columns.sentinel_to_null("x"), days) == [None, -10, None]


def test_bands_include_upper_bound_only(evaluate):
    ages = [18.0, 25.0, 25.1, 100.0, 101.0, None]
    assert evaluate(columns.assign_band("x", AGE_BANDS), ages) == [
        None,
        "18-25",
        "25-35",
        "65+",
        None,
        None,
    ]


@pytest.mark.parametrize("edges", [(0, 1), (0, 1, 1), (2, 1, 0)])
def test_bands_reject_invalid_edges(edges):
    with pytest.raises(ValueError):
        Bands(edges, ("low", "high"))


def test_row_statistics_skip_nulls(evaluate):
    names = ["a", "b", "c"]
    schema = "a double, b double, c double"
    rows = [(0.2, None, 0.6), (None, 0.4, None), (None, None, None), (0.1, 0.1, 0.1)]
    assert evaluate(columns.row_mean(names), rows, schema) == pytest.approx(
        [0.4, 0.4, None, 0.1]
    )
    assert evaluate(columns.row_std(names), rows, schema) == [
        pytest.approx(0.08**0.5),
        None,
        None,
        0,
    ]
    assert evaluate(columns.row_min(names), rows, schema) == [0.2, 0.4, None, 0.1]
    assert evaluate(columns.row_product(names), rows, schema) == pytest.approx(
        [None, None, None, 0.001]
    )
    assert evaluate(columns.row_sum([]), rows, schema) == [0, 0, 0, 0]


def test_supports_column_names_with_dots_spaces_and_backticks(spark):
    names = ["a.b", "c d", "e`f"]
    df = create_literal_df(spark, [(1, 2, None)], "a int, b int, c int").toDF(*names)
    assert df.select(columns.row_sum(names), columns.double_array(names)).first() == (
        3,
        [1, 2, None],
    )


def test_score_at_threshold_is_positive_class_but_low_risk(evaluate):
    predictions = evaluate(
        struct(predicted_class("x"), risk_label("x")), [0.49, 0.5, 0.51]
    )
    assert list(map(tuple, predictions)) == [
        (0, "LOW RISK"),
        (1, "LOW RISK"),
        (1, "HIGH RISK"),
    ]
