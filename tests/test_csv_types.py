"""Tests for CSV type inference and profiling. All fields are synthetic, and some are deliberately malformed."""

from riskloom.operators.profiling import summarise_values
from riskloom.operators.relational import create_literal_df, melt
from riskloom.operators.type_inference import infer_table_types, infer_types
from tests.support import get_physical_plan, collect_sorted_tuples

RAW_CSV_VALUES = [
    None,
    "",
    "NA",
    "N/A",
    "nan",
    "NAN",
    "NA\n",
    "7",
    "-7",
    "+7",
    "7.",
    "-.5",
    "1e3",
    "1e999",
    " 7",
    "-",
    "x",
]
RAW_CSV_VALUES += [
    "7 ",
    "7\x7f",
    "1f",
    "0x1p3",
    "0X1P3",
    "1.2.3",
    "1-2",
    "- 7",
    "/7",
    "-inf",
    "1_0",
    "1\u0663",
    "007",
]


def test_pattern_based_type_inference_matches_per_field_inference(spark):
    rows = [
        (text, "1", "2.5")
        for text in [*RAW_CSV_VALUES, "9" * 18, "9" * 19, str(2**63 - 1), "9" * 400]
        for _ in "ab"
    ]
    raw_df = create_literal_df(
        spark, rows, "`a.b` string, count string, pattern string"
    )
    melted_df = melt(raw_df, raw_df.columns, value="text", value_type="string")
    expected_df = infer_types(
        melted_df, create_literal_df(spark, zip(raw_df.columns), "column_name string")
    )
    assert collect_sorted_tuples(
        infer_table_types(raw_df, raw_df.columns)
    ) == collect_sorted_tuples(expected_df)


def test_summarises_numeric_columns_without_unpivoting_input(spark):
    summary_df = summarise_values(
        spark.range(4).selectExpr(
            *(f"id - {offset} AS x{offset}" for offset in range(30))
        )
    )
    assert "posexplode(array(cast(" not in get_physical_plan(summary_df)
    assert collect_sorted_tuples(
        summary_df.select("column_no", "min_value", "max_value", "mean_abs")
    ) == [
        (
            offset + 1,
            -offset,
            3 - offset,
            sum(abs(value - offset) for value in range(4)) / 4,
        )
        for offset in range(30)
    ]
