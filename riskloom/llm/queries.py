"""Queries that run each corpus operator on a full table in a data folder, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    struct,
    transform,
)

from riskloom.llm import (
    boilerplate,
    bpe,
    language_model,
    mixing,
    neighbours,
    pii,
    search,
    simhash,
    toxicity,
    unigram,
    warc,
)
from riskloom.llm.frames import id_hash_bucket
from riskloom.llm.pii_candidates import PII_KINDS
from riskloom.llm.pii_examples import generate_synthetic_examples
from riskloom.llm.tokenizer import load_tokenizer
from riskloom.operators.relational import ensure_min_partitions
from riskloom.sources.storage import materialize, generate_temp_path
from riskloom.sources.tables import table_path


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of those marked ``certain``."""

    def serialize_spans(spans_column: str) -> Column:
        return array_join(
            transform(
                spans_column,
                lambda span: concat_ws(":", span.kind, span.start, span.end),
            ),
            ",",
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            size(F.filter("certain", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    detections = pii.detect_pii(
        documents, pii.fit_detector(generate_synthetic_examples(spark))
    )
    return detections.withColumn(
        "certain", F.filter("spans", lambda span: span.certain)
    ).select(
        "doc_id",
        *map(count_certain_spans, PII_KINDS),
        sha2(serialize_spans("certain"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest neighbours of every hundredth embedding."""
    vectors = read_corpus_table(spark, folder, "embeddings")
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors), vectors.filter("vec_id % 100 = 0")
    )


def pages_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each web page's visible text and drop lines repeated across pages of the same host."""
    pages = read_corpus_table(spark, folder, "pages").select(
        "page_id",
        boilerplate.extract_host("url").alias("host"),
        boilerplate.extract_visible_text("html").alias("text"),
    )
    # Materialize because counting and filtering each scan the pages, and stripping HTML costs more than both.
    return boilerplate.drop_boilerplate(materialize(pages, "page-texts"), "host")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = ensure_min_partitions(read_corpus_table(spark, folder, "documents"))
    return with_token_digests(
        bpe.encode(documents, load_tokenizer(), round_trip=True)
    ).drop("token_ids")


def with_token_digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join("token_ids", ","), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _is_toxicity_holdout() -> Column:
    return id_hash_bucket("doc_id", 4).eqNullSafe(2)


def toxicity_model(
    spark: SparkSession, documents: DataFrame, folder: str
) -> toxicity.ToxicityModel:
    """Fit the toxicity model on three quarters of the labels, holding out the rest for evaluation."""
    return toxicity.fit_toxicity(
        documents,
        read_corpus_table(spark, folder, "labels").filter(~_is_toxicity_holdout()),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    documents = ensure_min_partitions(read_corpus_table(spark, folder, "documents"))
    score = toxicity_model(spark, documents, folder).score("text")
    scored = documents.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= toxicity.THRESHOLD).cast("int")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to deduplicated WARC files, then read back each record's metadata."""
    path = generate_temp_path(spark, "archives")
    warc.write_archives(read_corpus_table(spark, folder, "pages"), path)
    records = warc.resolve_revisits(warc.read_archives(spark, path, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten BM25 matches for every fiftieth document, using its full text as the query."""
    documents = read_corpus_table(spark, folder, "documents")
    return search.search(
        search.build_index(ensure_min_partitions(documents)),
        documents.filter("doc_id % 50 = 0"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the weighted source mix."""
    return mixing.plan_mix(read_corpus_table(spark, folder, "documents")).usage()


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the attention model and the unigram baseline.

    Both models are trained on four fifths of the documents.
    """
    documents = ensure_min_partitions(
        read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    )
    is_training = ~id_hash_bucket("doc_id", 5).eqNullSafe(1)
    word_counts = unigram.count_words(documents.filter(is_training))
    subwords = language_model.tokenize(
        documents,
        load_tokenizer(),
        is_training,
        common=unigram.collect_common_words(word_counts),
    )
    scores = language_model.score(subwords, language_model.train(subwords))
    baseline = unigram.finalize_scores(subwords.table, word_counts)
    join_key = struct("id", "digest")
    return (
        scores.withColumn("key", join_key)
        .join(baseline.withColumn("key", join_key).drop("id"), "key")
        .select(
            col("id").alias("doc_id"),
            "held_out",
            "n_tokens",
            "n_known",
            lit(word_counts.tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            "n_subwords",
        )
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.group_near_duplicates(
        ensure_min_partitions(read_corpus_table(spark, folder, "documents"))
    )
