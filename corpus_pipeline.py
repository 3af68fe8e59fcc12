"""Corpus pipeline from raw documents to training tokens: filter, clean, deduplicate, mix and encode.

Each stage takes the Spark session, the previous stage's output and the data directory.
All stages except the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from riskloom.llm import boilerplate, bpe, mixing, queries, simhash, toxicity
from riskloom.llm.frames import pack_columns
from riskloom.llm.tokenizer import load_tokenizer
from riskloom.operators.relational import ensure_min_partitions
from riskloom.sources.storage import join_path, generate_temp_path, store_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    docs = ensure_min_partitions(docs)
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, docs, sf_dir))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines repeated within a source and update ``n_chars``. No documents are dropped."""
    cleaned = boilerplate.drop_boilerplate(
        docs.select(pack_columns(docs), "source", "text"), "source"
    )
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(col("n_dropped") > 0, length("text")).otherwise(
            columns["n_chars"]
        )
    return cleaned.select(*(column.alias(name) for name, column in columns.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash group."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight. Each document appears zero, one or two times."""
    return mixing.plan_mix(docs).rows()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's BPE token ids, with digests of the ids and of the decoded text."""
    return queries.with_token_digests(
        bpe.encode(ensure_min_partitions(docs), load_tokenizer(), round_trip=True)
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to shared storage."""
    staging_dir = generate_temp_path(spark, "corpus")
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_table(stage(spark, docs, sf_dir), join_path(staging_dir, name))
    return docs
