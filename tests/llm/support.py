"""Synthetic data and pure-Python reference implementations shared by the corpus tests."""

import os
import random
import re

import pyarrow.parquet as pq

from riskloom.operators.relational import create_literal_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "id row key site line lines kept size start end spans score tokens fingerprint first repeat identity "
    "block digest payload toxic features found"
).split() + ["odd.name"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two  WORDS",
    "É é 😀 中文\x1cx\x85y\xa0z",
    "\n\nedges\n\n",
    "nul\x00byte",
]


def data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def read_rows(scale: str, table: str) -> list[dict]:
    return pq.read_table(
        os.path.join(data_folder(scale), f"{table}.parquet")
    ).to_pylist()


def create_partitioned_df(spark, rows, schema="doc_id long, text string", partitions=3):
    return create_literal_df(spark, rows, schema).repartition(partitions)


def with_conflicting_columns(df):
    extra_columns = [
        f"'extra' AS `{name}`"
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns)


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 2000) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df) -> bool:
    return bool(re.search("Python|Pandas|Arrow", get_physical_plan(df)))
