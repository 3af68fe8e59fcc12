import math
import random
import zlib
from collections import Counter
from dataclasses import replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from riskloom.llm import attention, language_model, queries, unigram
from riskloom.llm.attention import AttentionModel, ForwardPass, ModelShape
from riskloom.llm.buffers import Ragged, lengths_to_offsets
from riskloom.llm.language_model import TrainingSettings
from riskloom.llm.tokenizer import load_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    data_folder,
    create_partitioned_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    tokenize,
)

VOCAB_SIZE = 20


@pytest.fixture(scope="module")
def model():
    """Build a small model with random double-precision weights."""
    rng = np.random.default_rng(1)
    shape = ModelShape(width=4, hidden=6, window=5, stride=3, depth=3)
    initial_model = AttentionModel.from_counts(
        rng.integers(0, 9, VOCAB_SIZE) ** 3, shape, seed=1
    )
    return replace(
        initial_model, weights=rng.normal(0, 0.7, len(initial_model.weights))
    )


def to_ragged_array(*rows):
    return Ragged(
        np.array([token for row in rows for token in row], np.uint8),
        lengths_to_offsets([len(row) for row in rows]),
    )


def reference_log_probability(model, tokens):
    """Sum log probabilities token by token, conditioning each on the preceding tokens in its window."""
    shape = model.shape
    params = model.shape.parts(model.weights)
    pad_length = shape.window - shape.stride + 1
    padded = [VOCAB_SIZE] * pad_length + tokens
    log_prob = 0.0
    for pos, token in enumerate(tokens):
        context = params.embeddings[
            model.embedding_rows[padded[pos - pos % shape.stride : pos + pad_length]]
        ]
        weights = np.exp(
            context @ (context[-1] @ params.query)
            + params.distance_bias[: len(context)][::-1]
        )
        hidden = np.maximum(
            context[-1] @ params.from_token
            + weights / weights.sum() @ context @ params.from_context,
            0,
        )
        hidden[-1] = 1
        node = int(model.classes[token]) + 2**shape.depth
        while node > 1:
            log_prob -= math.log1p(
                math.exp((-1 if node % 2 else 1) * hidden @ params.decisions[node // 2])
            )
            node //= 2
        log_prob += model.log_shares[token]
    return log_prob


def test_batched_windows_score_each_token_once(model):
    rng = random.Random(1)
    rows = [
        [rng.randrange(VOCAB_SIZE) for _ in range(length)]
        for length in (1, 2, 3, 4, 6, 7, 40, 1)
    ]
    expected = [reference_log_probability(model, row) for row in rows]
    assert model.log_probabilities(to_ragged_array(*rows)) == pytest.approx(expected)


@pytest.mark.parametrize("prefix", [[3], [3, 7, 1], [3, 7, 1, 9, 9]])
def test_next_token_probabilities_sum_to_one(model, prefix):
    scores = model.log_probabilities(
        to_ragged_array(prefix, *([*prefix, token] for token in range(VOCAB_SIZE)))
    )
    assert np.exp(scores[1:] - scores[0]).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(model):
    windows, _ = model.windows(to_ragged_array([1, 5, 5, 19, 0, 3, 8], [2, 4]))

    def compute_loss(delta):
        return (
            -ForwardPass(replace(model, weights=model.weights + delta), windows)
            .log_probabilities()
            .sum()
        )

    expected = [
        (compute_loss(step) - compute_loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(model.weights))
    ]
    assert ForwardPass(model, windows).gradient() == pytest.approx(expected, abs=1e-6)


def test_results_are_independent_of_attention_block_size(model, monkeypatch):
    windows, _ = model.windows(to_ragged_array([*range(VOCAB_SIZE)], [2, 4, 2]))
    baseline = ForwardPass(model, windows)
    monkeypatch.setattr(attention, "_WINDOWS_IN_CACHE", 3)
    assert ForwardPass(model, windows).gradient() == pytest.approx(baseline.gradient())
    assert ForwardPass(
        model, windows, learning=False
    ).log_probabilities() == pytest.approx(baseline.log_probabilities())


def test_attention_learns_dependencies_beyond_previous_token(spark):
    rng = random.Random(1)
    pairs = [("red", "fire"), ("blue", "sea"), ("green", "grass"), ("white", "snow")]

    def generate_pair_text(matching):
        left_pairs = rng.choices(pairs, k=20)
        right_pairs = left_pairs if matching else rng.choices(pairs, k=20)
        return " ".join(
            f"{left[0]} like {right[1]}" for left, right in zip(left_pairs, right_pairs)
        )

    documents = create_partitioned_df(
        spark, [(n, generate_pair_text(n < 3050)) for n in range(3100)]
    )
    subwords = language_model.tokenize(
        documents, load_tokenizer(), col("doc_id") < 3000
    )
    scores = language_model.score(subwords, language_model.train(subwords)).filter(
        "held_out"
    )
    mean_scores = dict(scores.groupBy(col("id") < 3050).avg("score").collect())
    best_without_attention = 40 * math.log10(1 / 4)
    assert mean_scores[False] < best_without_attention < mean_scores[True] - 5


def test_training_outperforms_token_count_baseline_on_held_out_documents(spark):
    documents = queries.read_corpus_table(
        spark, data_folder("sf0.01"), "documents"
    ).repartition(4)
    subwords = language_model.tokenize(
        documents, load_tokenizer(), col("doc_id") % 5 > 0
    )
    untrained_score, trained_score = (
        language_model.score(
            subwords, language_model.train(subwords, TrainingSettings(epochs=epochs))
        )
        .filter("held_out")
        .agg(F.sum("score"))
        .first()[0]
        for epochs in (0, 1)
    )
    assert untrained_score < trained_score * 1.15


def reference_baseline(rows):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1

    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out(doc_id)
        for token in [*tokenize(text), None]
    )
    total, result = counts.total(), []
    for doc_id, text in rows:
        token_counts = [counts[token] for token in [*tokenize(text), None]]
        score = math.fsum(
            math.log10((count + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        result.append(
            (
                doc_id,
                is_held_out(doc_id),
                len(token_counts),
                sum(map(bool, token_counts)),
                total,
                score,
            )
        )
    return sorted(result, key=lambda row: str(row[:5]))


def assert_valid_scores(actual, rows):
    actual, expected = sorted(actual, key=lambda row: str(row[:5])), reference_baseline(
        rows
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    assert all(-math.inf < row.score < 0 for row in actual)


def test_corpus_scores_are_valid(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_rows("sf0.001", "documents")]
    assert_valid_scores(
        queries.language_model_scores(spark, data_folder("sf0.001")).collect(), rows
    )


@pytest.mark.parametrize("filled", [True, False])
def test_scoring_handles_edge_cases_and_empty_input(spark, tmp_path, filled):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "one"),
        (3, "other"),
        (20, generate_text(random.Random(1), 100_000)),
    ]
    rows = rows if filled else []
    with_conflicting_columns(create_partitioned_df(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_valid_scores(
        queries.language_model_scores(spark, str(tmp_path)).collect(), rows
    )


def test_unigram_scores_are_independent_of_common_word_limit(spark, many_tasks):
    rng = random.Random(2)
    documents = create_partitioned_df(
        spark, [(n, generate_text(rng, 40)) for n in range(100)]
    )
    counts = unigram.count_words(documents.filter("doc_id < 70"))
    low_limit_scores, high_limit_scores = (
        sorted(
            unigram.compute_unigram_scores(documents, counts, common_words=n).collect()
        )
        for n in (3, 9999)
    )
    assert np.array(low_limit_scores) == pytest.approx(np.array(high_limit_scores))


@pytest.mark.parametrize("common_words", [1, 99])
def test_long_words_are_counted_exactly_with_bounded_key_length(spark, common_words):
    rows = [(n, f"{'é' * 500} {'x' * (62 + n % 7)} {'y' * 90}{n}") for n in range(40)]
    documents = create_partitioned_df(spark, rows)
    counts = unigram.count_words(documents.filter("crc32(string(doc_id)) % 5 != 1"))
    assert counts.table.agg(F.max(octet_length("word"))).first()[0] == 65
    scores = unigram.compute_unigram_scores(
        documents, counts, common_words=common_words
    ).drop("digest")
    expected = sorted(
        (doc_id, num_tokens, num_in_vocab, score)
        for doc_id, _, num_tokens, num_in_vocab, _, score in reference_baseline(rows)
    )
    assert np.array(sorted(scores.collect())) == pytest.approx(np.array(expected))


@pytest.mark.parametrize("common_words", [None, 20])
def test_subword_ids_and_counts_match_tokenizer(spark, common_words):
    rng = random.Random(3)
    tokenizer = load_tokenizer()
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"{generate_text(rng, 30)} {'Long' * 30}" for _ in range(30)),
    ]
    documents = create_partitioned_df(spark, enumerate(texts))
    common_vocab = common_words and unigram.collect_common_words(
        unigram.count_words(documents), common_words
    )
    subwords = language_model.tokenize(
        documents, tokenizer, col("doc_id") % 3 > 0, common=common_vocab
    )

    def reference_encode(text):
        encoded_words = (
            tokenizer.encode(pa.array([f" {word}"])).values.tolist()
            for word in tokenize(text)
        )
        return [*chain.from_iterable(encoded_words), tokenizer.size]

    expected = dict(enumerate(map(reference_encode, texts)))
    actual = subwords.table.collect()
    assert {
        row.id: np.frombuffer(row.tokens, subwords.id_type).tolist() for row in actual
    } == expected
    training_tokens = [
        token for doc_id, ids in expected.items() if doc_id % 3 for token in ids
    ]
    token_counts = sum(
        np.frombuffer(row.tokens, np.int64) for row in subwords.tallies.collect()
    )
    assert (
        token_counts == np.bincount(training_tokens, minlength=subwords.vocabulary)
    ).all()


def test_training_task_size_stays_bounded_as_corpus_grows(spark):
    cores = spark.sparkContext.defaultParallelism
    for num_splits, expected_tasks in (
        (1, 1),
        (8 * cores, cores),
        (80 * cores + 1, 11 * cores),
    ):
        scan_df = spark.range(num_splits, numPartitions=num_splits)
        assert (
            language_model.coalesce_scan(scan_df).rdd.getNumPartitions()
            == expected_tasks
        )
