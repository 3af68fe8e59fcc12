"""Word unigram model, used as a baseline for other language models.

Every word in the training corpus is counted. A bounded set of the most frequent words is shipped in
the task closure. The rest are looked up with a join, where they are too rare to cause key skew.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    size,
    xxhash64,
)

from riskloom.llm.buffers import (
    Ragged,
    EncodedWords,
    dictionary_encode_words,
    rebatch_by_size,
    split_words,
)
from riskloom.llm.frames import select_id_and_text, sanitize_text
from riskloom.operators.relational import top_k
from riskloom.sources.storage import materialize

SMOOTHING = 0.5
COMMON_WORDS = 200_000
# Words are never empty, so the empty string is a safe end-of-text token.
END_TOKEN = ""
MAX_KEY_BYTES = 65
PARTIAL_SCHEMA = "n_tokens long, common_logs double, rare array<string>"

_TEXT_BATCH_BYTES = 16 << 20


@dataclass(frozen=True)
class WordCounts:
    """A materialized ``(word, count)`` table with its token total and vocabulary size. Very long words are hashed."""

    table: DataFrame
    tokens: int
    distinct: int


def _hash_long_words(words: pa.Array) -> pa.Array:
    """Replace each very long word with its SHA-256, prefixed with a space so it cannot collide with a real word."""
    is_long = pc.greater(pc.binary_length(words), MAX_KEY_BYTES)
    digests = [
        " " + hashlib.sha256(word.as_buffer()).hexdigest()
        for word in words.filter(is_long)
    ]
    return pc.replace_with_mask(words, is_long, pa.array(digests)) if digests else words


def count_words(documents: DataFrame, text_column: str = "text") -> WordCounts:
    """Count ASCII-lowercased words, plus one end token per row. Null text is treated as empty."""

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, budget=_TEXT_BATCH_BYTES):
            words, counts = pc.value_counts(split_words(batch["text"])[0]).flatten()
            yield pa.record_batch({"word": _hash_long_words(words), "count": counts})
            yield pa.record_batch({"word": [END_TOKEN], "count": [batch.num_rows]})

    partial_counts = documents.select(
        sanitize_text(text_column).alias("text")
    ).mapInArrow(count_batch_words, "word string, count long")
    # Counts are already pre-aggregated, so repartition first to skip a redundant map-side aggregation.
    total_counts = (
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    table = materialize(total_counts, "word-counts")
    token_count, vocabulary_size = table.agg(F.sum("count"), count("*")).first()
    return WordCounts(table, token_count or 0, vocabulary_size)


def split_with_end_token(texts: pa.Array) -> EncodedWords:
    """Tokenize each text into dictionary-encoded words and append the end token."""
    vocabulary, encoded = dictionary_encode_words(texts)
    terminated = Ragged(
        np.insert(encoded.values, encoded.offsets[1:], len(vocabulary)),
        encoded.offsets + np.arange(len(texts) + 1),
    )
    return EncodedWords(
        pa.concat_arrays([vocabulary, pa.array([END_TOKEN])]), terminated
    )


@dataclass(frozen=True, eq=False)
class CommonWords:
    """Lookup of frequent words shipped to each task. ``counts`` ends with a 0 sentinel for all other words."""

    words: pa.Array
    counts: np.ndarray

    def places(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in the common words, or -1 if absent."""
        return (
            pc.index_in(_hash_long_words(vocabulary), self.words)
            .fill_null(-1)
            .to_numpy()
        )

    def partial_scores(
        self, encoded: EncodedWords, common_indices: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Return the ``PARTIAL_SCHEMA`` columns: token count, common-word score and unscored rare words."""
        vocabulary, (tokens, offsets) = encoded
        word_counts = self.counts[common_indices]
        log_counts = np.where(
            word_counts > 0, np.log10(word_counts + SMOOTHING), 0
        ).take(tokens)
        rare_positions = np.flatnonzero((word_counts == 0).take(tokens))
        rare_offsets = pa.array(np.searchsorted(rare_positions, offsets), pa.int32())
        return {
            "n_tokens": np.diff(offsets),
            "common_logs": np.add.reduceat(log_counts, offsets[:-1]),
            "rare": pa.ListArray.from_arrays(
                rare_offsets, _hash_long_words(vocabulary).take(tokens[rare_positions])
            ),
        }


def collect_common_words(counts: WordCounts, limit: int = COMMON_WORDS) -> CommonWords:
    top_words = top_k(
        counts.table.filter(col("count") > 1), limit, desc("count")
    ).toArrow()
    return CommonWords(
        top_words["word"].combine_chunks(), np.append(top_words["count"].to_numpy(), 0)
    )


def compute_unigram_scores(
    documents: DataFrame,
    counts: WordCounts,
    id_column: str = "doc_id",
    text_column: str = "text",
    common_words: int = COMMON_WORDS,
) -> DataFrame:
    """Return ``(id, digest, n_tokens, n_known, base_score)`` for each distinct id and text.

    ``digest`` is the XXH64 of the text. Tokens are the words plus one end token, and a token is known
    if it is in ``counts``. ``base_score`` sums ``log10((c + 0.5) / (N + 0.5 (V + 1)))`` over the tokens.
    """
    common_lookup = collect_common_words(counts, common_words)

    def score_common_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, budget=_TEXT_BATCH_BYTES):
            words = split_with_end_token(batch["text"])
            scores = common_lookup.partial_scores(
                words, common_lookup.places(words.distinct)
            )
            yield pa.record_batch(
                {"id": batch["id"], "digest": batch["digest"], **scores}
            )

    texts = select_id_and_text(documents, id_column, text_column).withColumn(
        "digest", xxhash64("text")
    )
    partial_scores = texts.mapInArrow(
        score_common_words, f"id long, digest long, {PARTIAL_SCHEMA}"
    )
    materialized = materialize(
        partial_scores.withColumn("row", monotonically_increasing_id()),
        "unigram-scores",
    )
    return finalize_scores(materialized, counts)


def finalize_scores(partial_scores: DataFrame, counts: WordCounts) -> DataFrame:
    """Join in rare-word counts to produce the output of ``compute_unigram_scores``.

    ``partial_scores`` must be materialized and include ``id``, ``digest`` and a unique ``row``.
    """
    rare_stats = partial_scores.select("row", explode("rare").alias("word")).join(
        counts.table, "word"
    )
    rare_stats = rare_stats.groupBy("row").agg(
        count("*").alias("rare_known"),
        F.sum(log10(col("count") + SMOOTHING)).alias("rare_logs"),
    )
    joined = (
        partial_scores.withColumn("rare", size("rare"))
        .join(rare_stats, "row", "left")
        .fillna(0, rare_stats.columns)
    )
    unknown_count = col("rare") - col("rare_known")
    log_count_sum = (
        col("common_logs") + col("rare_logs") + unknown_count * log10(lit(SMOOTHING))
    )
    smoothed_total = lit(counts.tokens + SMOOTHING * (counts.distinct + 1))
    return joined.groupBy("id", "digest").agg(
        F.max("n_tokens").alias("n_tokens"),
        F.max(col("n_tokens") - unknown_count).alias("n_known"),
        F.max(log_count_sum - col("n_tokens") * log10(smoothed_total)).alias(
            "base_score"
        ),
    )
