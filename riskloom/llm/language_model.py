"""Train the attention model on a full corpus and score documents with it.

Texts are tokenized into subword ids once and materialized. Training uses local SGD (Stich, 2019):
training documents are assigned to rounds, each task trains on its partition of a round starting from
the global weights, and Spark averages the weight deltas. Every training token is used once per epoch.
Only the weights and one count per vocabulary entry are collected to the driver.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.llm.attention import Adam, AttentionModel, ForwardPass, ModelShape
from riskloom.llm.buffers import Ragged, EncodedWords, rebatch_by_size
from riskloom.llm.frames import select_id_and_text
from riskloom.llm.tokenizer import Tokenizer
from riskloom.llm.unigram import (
    END_TOKEN,
    MAX_KEY_BYTES,
    PARTIAL_SCHEMA,
    CommonWords,
    split_with_end_token,
)
from riskloom.sources.storage import materialize

_SUBWORD_SCHEMA = "id long, digest long, tokens binary, round int"
# Sentinel ``round`` values: a held-out text (scored only), and a task's training token counts.
_HELD_OUT, _TALLY = -1, -2
_TEXT_BATCH_BYTES = 8 << 20
_WORDS_AT_ONCE = 1 << 15
# Longer tasks train more between averaging steps, but cost more to recompute if an executor is lost.
_MAX_SPLITS_PER_TASK = 8


@dataclass(frozen=True)
class TrainingSettings:
    shape: ModelShape = ModelShape()
    epochs: int = 1
    learning_rate: float = 0.02
    # Mini-batches are sized for about ``steps`` steps per task per epoch, clipped to ``step_tokens``.
    steps: int = 500
    step_tokens: tuple[int, int] = (256, 16_384)
    seed: int = 42


@dataclass(frozen=True)
class TokenizedCorpus:
    """Materialized rows ``(id, digest, tokens, round)``; ``digest`` is the XXH64 hash of the text."""

    table: DataFrame
    # One row per writer task; ``tokens`` holds that task's count of each token id in the training rows.
    tallies: DataFrame
    # Vocabulary size: the tokenizer's ids plus a final end-of-text id.
    vocabulary: int
    rounds: int

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(self.vocabulary)


def _encode_words(words: pa.Array, tokenizer: Tokenizer, id_type: np.dtype) -> pa.Array:
    """Encode each word, prefixed with a space, as packed token ids. ``END_TOKEN`` gets a dedicated id."""
    prefixed = pc.binary_join_element_wise("", words, " ")
    parts = (
        tokenizer.encode(prefixed[i : i + _WORDS_AT_ONCE])
        for i in range(0, len(words), _WORDS_AT_ONCE)
    )
    chunks = [
        Ragged(ids.astype(id_type), offsets).to_binary() for ids, offsets in parts
    ]
    encoded = pa.chunked_array(chunks, pa.large_binary()).combine_chunks()
    end_id = pa.scalar(id_type.type(tokenizer.size).tobytes(), encoded.type)
    return pc.if_else(pc.equal(words, END_TOKEN), end_id, encoded)


def _encode_texts(
    words: EncodedWords,
    cache_indices: np.ndarray,
    cache: pa.Array,
    tokenizer: Tokenizer,
    id_type: np.dtype,
) -> Ragged:
    """Return each text's token ids, encoding only the words missing from ``cache``."""
    # Very long words are keyed by digest, so their cache entry encodes the digest rather than the word.
    is_miss = (cache_indices < 0) | (
        pc.binary_length(words.distinct).to_numpy() > MAX_KEY_BYTES
    )
    encodings = pa.concat_arrays(
        [cache, _encode_words(words.distinct.filter(is_miss), tokenizer, id_type)]
    )
    encodings = encodings.take(
        np.where(is_miss, len(cache) + np.cumsum(is_miss) - 1, cache_indices)
    )
    return Ragged.of_bytes(encodings.take(words.texts.values), id_type).regroup(
        words.texts.offsets
    )


def tokenize(
    documents: DataFrame,
    tokenizer: Tokenizer,
    is_training: Column,
    id_column: str = "doc_id",
    text_column: str = "text",
    num_rounds: int = 6,
    common: CommonWords | None = None,
) -> TokenizedCorpus:
    """Materialize each row's lowercased words as subword ids. Null, empty or blank text yields only the end id.

    Rows where ``is_training`` is true are assigned to rounds by hash. Each round is twice the size of
    the previous one, so weights are averaged more often early on, while they still change quickly.

    ``common`` words are encoded once rather than per batch. When given, the table also includes the
    columns that ``unigram.finalize_scores`` needs, so the baseline does not have to rescan the texts.
    """
    vocab_size = tokenizer.size + 1
    id_type = np.min_scalar_type(vocab_size)
    cache = _encode_words(
        common.words if common else pa.array([], pa.string()), tokenizer, id_type
    )
    schema = StructType.fromDDL(
        f"{_SUBWORD_SCHEMA}, {PARTIAL_SCHEMA}" if common else _SUBWORD_SCHEMA
    )
    arrow_schema = to_arrow_schema(schema)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_counts = np.zeros(vocab_size, np.int64)
        for batch in rebatch_by_size(batches, budget=_TEXT_BATCH_BYTES):
            words = split_with_end_token(batch["text"])
            cache_indices = (
                common.places(words.distinct)
                if common
                else np.full(len(words.distinct), -1)
            )
            tokens = _encode_texts(
                words, cache_indices, cache, tokenizer, id_type
            ).to_binary()
            train_tokens = Ragged.of_bytes(
                tokens.filter(pc.not_equal(batch["round"], _HELD_OUT)), id_type
            )
            token_counts += np.bincount(train_tokens.values, minlength=vocab_size)
            columns = {name: batch[name] for name in ("id", "digest", "round")} | {
                "tokens": tokens.cast(pa.binary())
            }
            baseline_columns = (
                common.partial_scores(words, cache_indices) if common else {}
            )
            yield pa.record_batch(columns | baseline_columns, schema=arrow_schema)
        yield pa.RecordBatch.from_pylist(
            [{"tokens": token_counts.tobytes(), "round": _TALLY}], arrow_schema
        )

    texts = select_id_and_text(
        documents, id_column, text_column, is_training.alias("training")
    )
    hash_bucket = pmod(xxhash64("id", "digest"), (1 << num_rounds) - 1) + 1
    round_index = when(col("training"), length(F.bin(hash_bucket)) - 1).otherwise(
        _HELD_OUT
    )
    texts = texts.withColumn("digest", xxhash64("text")).select(
        "id", "digest", "text", round_index.alias("round")
    )
    encoded = texts.mapInArrow(encode_batches, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    table = materialize(encoded, "subwords", partition_by=["round"])
    is_counts_row = col("round") == _TALLY
    return TokenizedCorpus(
        table.where(~is_counts_row), table.where(is_counts_row), vocab_size, num_rounds
    )


def _iter_token_batches(
    batches: Iterator[pa.RecordBatch], id_type: np.dtype
) -> Iterator[Ragged]:
    return (
        Ragged.of_bytes(batch["tokens"], id_type)
        for batch in rebatch_by_size(batches, "tokens")
    )


def coalesce_scan(df: DataFrame) -> DataFrame:
    """Coalesce a scan into the fewest full task waves that keep the input splits per task bounded."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_waves = math.ceil(
        df.rdd.getNumPartitions() / (parallelism * _MAX_SPLITS_PER_TASK)
    )
    return df.coalesce(parallelism * max(num_waves, 1))


def _sum_partition_vectors(tokens: DataFrame, compute_vector, size: int) -> np.ndarray:
    """Sum one vector per partition. Spark aggregates by index, so no task receives all the vectors."""

    def emit_nonzero_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vector = compute_vector(batches)
        indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"place": indices, "value": vector[indices].astype(np.float64)}
        )

    df = coalesce_scan(tokens.select("tokens"))
    sums = (
        df.mapInArrow(emit_nonzero_entries, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(size)
    total[sums[0].to_numpy()] = sums[1].to_numpy()
    return total


def _train_round(
    model: AttentionModel,
    tokens: DataFrame,
    id_type: np.dtype,
    batch_size: int,
    learning_rate: float,
    seed: int,
) -> AttentionModel:
    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        """Return the partition's weight delta scaled by its window count, with that count appended."""
        local_model = replace(model, weights=model.weights.copy())
        optimizer = Adam(local_model.weights, learning_rate)
        rng = np.random.default_rng(seed)
        num_windows = 0
        for texts in _iter_token_batches(batches, id_type):
            windows, _ = local_model.windows(texts)
            num_windows += len(windows)
            for batch_indices in np.array_split(
                rng.permutation(len(windows)), -(-len(windows) // batch_size)
            ):
                optimizer.step(
                    ForwardPass(local_model, windows[batch_indices]).gradient()
                )
        return (
            np.append((local_model.weights - model.weights).astype(np.float64), 1)
            * num_windows
        )

    sums = _sum_partition_vectors(tokens, train_partition, len(model.weights) + 1)
    return replace(
        model, weights=(model.weights + sums[:-1] / max(sums[-1], 1)).astype(np.float32)
    )


def train(
    corpus: TokenizedCorpus, settings: TrainingSettings = TrainingSettings()
) -> AttentionModel:
    """Fit the model on all training rows. With no training rows, the token distribution is uniform.

    The weights vary slightly with how the rows are partitioned.
    """
    table = corpus.table
    vocab_size = corpus.vocabulary
    id_type = corpus.id_type

    def sum_token_counts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = (
            rows.values.reshape(-1, vocab_size).sum(axis=0)
            for rows in _iter_token_batches(batches, np.int64)
        )
        return sum(counts, np.zeros(vocab_size))

    counts = _sum_partition_vectors(corpus.tallies, sum_token_counts, vocab_size)
    model = AttentionModel.from_counts(counts, settings.shape, settings.seed)
    tokens_per_task = counts.sum() / table.sparkSession.sparkContext.defaultParallelism
    batch_size = max(
        1,
        int(np.clip(tokens_per_task / settings.steps, *settings.step_tokens))
        // settings.shape.stride,
    )
    total_rounds = settings.epochs * corpus.rounds
    for round_index in range(total_rounds):
        learning_rate = settings.learning_rate * (1 - (round_index / total_rounds) ** 2)
        round_df = table.where(col("round") == round_index % corpus.rounds)
        model = _train_round(
            model,
            round_df,
            id_type,
            batch_size,
            learning_rate,
            settings.seed + round_index,
        )
    return model


def score(corpus: TokenizedCorpus, model: AttentionModel) -> DataFrame:
    """Return ``id``, ``digest``, ``held_out``, ``n_subwords`` and ``score`` for each corpus row.

    ``score`` is the log10 probability of the full text including its end token, counting each subword once.
    """
    id_type = corpus.id_type

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "tokens"):
            texts = Ragged.of_bytes(batch["tokens"], id_type)
            scores = pa.array(model.log_probabilities(texts) / np.log(10))
            yield batch.set_column(
                3, "n_subwords", pa.array(texts.lengths)
            ).append_column("score", scores)

    df = corpus.table.select(
        "id", "digest", (col("round") == _HELD_OUT).alias("held_out"), "tokens"
    )
    return df.mapInArrow(
        score_batches,
        "id long, digest long, held_out boolean, n_subwords long, score double",
    )
