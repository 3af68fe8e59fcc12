"""Score documents for toxicity by fuzzy matching against a lexicon learned from labels.

Fitting reads a bounded sample of the labelled documents. Scoring reads every text once and does not
shuffle. A document's score depends only on its text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from riskloom.functions.columns import ColumnOrName, as_column
from riskloom.llm.abuse import (
    DEFAULT_MATCH_CONFIDENCE,
    EVIDENCE_FEATURES,
    Lexicon,
    normalize_words,
    sigmoid,
)
from riskloom.llm.buffers import rebatch_by_size
from riskloom.llm.frames import select_id_and_text, sanitize_text
from riskloom.llm.levenshtein import LexiconAutomaton
from riskloom.operators.relational import top_k
from riskloom.sources.storage import checkpoint, materialize

THRESHOLD = 0.3

# The intercept, then one coefficient per evidence feature: two direct hits are toxic, quoted hits are not.
_PRIOR_COEFFICIENTS = (-5.0, 5.0, 0.0, 1.0, -0.1)
_PRIOR_STRENGTH = 0.3
# Likelihood of an abusive word appearing in a clean document, relative to any other word.
_CLEAN_LEAKAGE_RATE = 0.1
_MIN_TERM_WEIGHT = 0.2
_CALIBRATION_MODULUS = 4
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ToxicitySettings:
    # Maximum number of labelled documents used for fitting, sampled by id hash.
    max_labelled: int = 200_000
    # Prior estimate of the number of distinct abusive words in the corpus.
    expected_terms: int = 200
    # Model size limits: keep the strongest terms and the most frequent labelled words that fuzzy-match them.
    max_terms: int = 5_000
    max_known_words: int = 200_000
    seed: int = 42


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    lexicon: Lexicon
    coefficients: np.ndarray = field(
        default_factory=lambda: np.array(_PRIOR_COEFFICIENTS)
    )

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that a whole text is toxic. Null and empty texts have no hits and score low."""

        def score_batches(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in text_arrays:
                for batch in rebatch_by_size([pa.record_batch({"text": texts})]):
                    features = _build_design_matrix(
                        self.lexicon.evidence(batch["text"])
                    )
                    yield pa.array(sigmoid((features * self.coefficients).sum(axis=1)))

        return arrow_udf(score_batches, "double")(sanitize_text(text))


def _build_design_matrix(evidence: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(evidence)), np.log1p(evidence)])


def _extract_word_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency in clean texts, and its adjacent words in each toxic text."""
    for batch in rebatch_by_size(batches):
        vocabulary, encoded = normalize_words(batch["text"])
        pairs, positions = np.unique(
            encoded.values.astype(np.int64) << 32 | encoded.owners, return_index=True
        )
        word_ids, doc_indices = pairs >> 32, pairs & 0xFFFFFFFF
        is_toxic, is_calibration = (
            batch[name].to_numpy(False)[doc_indices]
            for name in ("toxic", "calibrating")
        )
        keys, clean_counts = np.unique(
            (2 * word_ids + is_calibration)[~is_toxic], return_counts=True
        )
        positions, doc_indices = positions[is_toxic], doc_indices[is_toxic]
        prev_positions = np.maximum(positions - 1, encoded.offsets[doc_indices])
        next_positions = np.minimum(positions + 1, encoded.offsets[doc_indices + 1] - 1)
        null_context = pa.nulls(len(keys), pa.string())
        yield pa.record_batch(
            {
                "word": vocabulary.take(np.append(keys // 2, word_ids[is_toxic])),
                "calibrating": np.append(keys % 2 == 1, is_calibration[is_toxic]),
                "clean": np.append(clean_counts, np.zeros_like(positions)),
                "before": pa.concat_arrays(
                    [null_context, vocabulary.take(encoded.values[prev_positions])]
                ),
                "after": pa.concat_arrays(
                    [null_context, vocabulary.take(encoded.values[next_positions])]
                ),
            }
        )


def _count_words_by_label(sample: DataFrame) -> DataFrame:
    """Count each word's toxic and clean occurrences, both with and without the calibration split.

    Toxic occurrences are deduplicated by their adjacent words, so duplicate texts do not inflate the count.
    """
    schema = "word string, calibrating boolean, clean long, before string, after string"
    occurrences = sample.mapInArrow(_extract_word_occurrences, schema)
    context_hash = when(col("clean") == 0, xxhash64("before", "after")).alias(
        "neighbours"
    )
    context_counts = occurrences.groupBy("word", context_hash).agg(
        F.sum("clean").alias("clean"),
        F.sum(expr("IF(calibrating, 0, clean)")).alias("trial_clean"),
        bool_or(~col("calibrating")).alias("in_trial"),
    )
    return context_counts.groupBy("word").agg(
        count("neighbours").alias("toxic"),
        F.sum("clean").alias("clean"),
        count(when(col("in_trial"), col("neighbours"))).alias("trial_toxic"),
        F.sum("trial_clean").alias("trial_clean"),
    )


def _learn_lexicon(counts: DataFrame, settings: ToxicitySettings) -> Lexicon:
    """Learn a lexicon from each word's log-odds of being abusive versus following the background distribution."""
    vocabulary_size, toxic_total, clean_total = (
        total or 0
        for total in counts.agg(count("*"), F.sum("toxic"), F.sum("clean")).first()
    )
    base_rate = (toxic_total + 0.5) / (toxic_total + clean_total + 1)
    abusive_rate = 1 - (1 - base_rate) * _CLEAN_LEAKAGE_RATE
    evidence = col("toxic") * math.log(abusive_rate / base_rate) + col(
        "clean"
    ) * math.log(_CLEAN_LEAKAGE_RATE)
    prior_log_odds = math.log(
        settings.expected_terms / (vocabulary_size + 50 * settings.expected_terms)
    )
    counts = counts.withColumn("evidence", evidence)
    candidates = counts.filter(
        evidence + prior_log_odds >= math.log(_MIN_TERM_WEIGHT / (1 - _MIN_TERM_WEIGHT))
    )
    candidates = candidates.filter(
        (col("toxic") > 1) & col("word").rlike(r"^[\p{L}\p{N}].{1,63}$")
    )
    top_terms = top_k(
        candidates, settings.max_terms, desc("evidence"), "word"
    ).toArrow()
    terms = top_terms["word"].to_pylist()

    def filter_fuzzy_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        automaton = LexiconAutomaton(terms)
        for batch in batches:
            yield batch.take(np.unique(automaton.matches(batch["word"])[:, 0]))

    fuzzy_matches = counts.mapInArrow(filter_fuzzy_matches, counts.schema)
    known_words = (
        top_k(fuzzy_matches, settings.max_known_words, desc("clean"), "word")
        .toArrow()
        .combine_chunks()
    )
    # If many benign words fuzzy-match a term, an unseen word that matches it is probably benign too.
    word_indices, term_indices, distances = (
        LexiconAutomaton(terms).matches(known_words["word"].combine_chunks()).T
    )
    label_counts = known_words["toxic"].to_numpy(), known_words["clean"].to_numpy()
    confidence_sums = np.tile(DEFAULT_MATCH_CONFIDENCE, (len(terms), 1))
    match_counts = np.ones((len(terms), len(DEFAULT_MATCH_CONFIDENCE)))
    np.add.at(
        confidence_sums,
        (term_indices, distances),
        (label_counts[0] / sum(label_counts) - base_rate)[word_indices],
    )
    np.add.at(match_counts, (term_indices, distances), 1)
    return Lexicon(
        terms,
        sigmoid(top_terms["evidence"].to_numpy() + prior_log_odds),
        np.clip(confidence_sums / match_counts, 0, DEFAULT_MATCH_CONFIDENCE),
        known_words["word"].to_pylist(),
        known_words["evidence"].to_numpy(),
    )


def _calibrate(sample: DataFrame, lexicon: Lexicon, max_rows: int) -> np.ndarray:
    """Fit a logistic regression on the evidence features, regularized towards the prior in case labels are few."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            columns = dict(zip(EVIDENCE_FEATURES, lexicon.evidence(batch["text"]).T))
            yield pa.record_batch(
                {"id": batch["id"], "toxic": batch["toxic"], **columns}
            )

    schema = "id long, toxic boolean, " + ", ".join(
        f"{name} double" for name in EVIDENCE_FEATURES
    )
    rows = top_k(
        sample.mapInArrow(extract_features, schema), max_rows, "id", *EVIDENCE_FEATURES
    ).toArrow()
    features = _build_design_matrix(
        np.column_stack([rows[name].to_numpy() for name in EVIDENCE_FEATURES])
    )
    labels = rows["toxic"].to_numpy()
    prior = np.array(_PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + _PRIOR_STRENGTH * (
            coefficients - prior
        )
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, 2 * np.abs(step).max())
    return coefficients


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a lexicon and its scoring coefficients on the labelled documents.

    The score is calibrated on a held-out quarter of the sample, using a lexicon trained on the
    rest. Null labels and ids are ignored, and an id with several labels is toxic if any label is.
    Without toxic examples the lexicon is empty and every text scores low.
    """
    doc_labels = labels.select(
        as_column(id_column).cast("long").alias("id"),
        as_column(label_column).alias("toxic"),
    )
    doc_labels = (
        doc_labels.dropna()
        .groupBy("id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    sample_hash = xxhash64(lit(settings.seed), "id")
    doc_labels = checkpoint(top_k(doc_labels, settings.max_labelled, sample_hash, "id"))
    sample = select_id_and_text(documents, id_column, text_column).join(
        broadcast(doc_labels), "id"
    )
    sample = sample.withColumn(
        "calibrating", pmod(sample_hash, _CALIBRATION_MODULUS) == 0
    )

    counts = materialize(_count_words_by_label(sample), "toxicity-words")
    train_counts = counts.selectExpr(
        "word", "trial_toxic AS toxic", "trial_clean AS clean"
    ).filter("toxic + clean > 0")
    return ToxicityModel(
        _learn_lexicon(counts.select(train_counts.columns), settings),
        _calibrate(
            sample.filter("calibrating"),
            _learn_lexicon(train_counts, settings),
            settings.max_labelled,
        ),
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that score below the threshold, unchanged. Null text is treated as empty."""
    return documents.filter(model.score(text_column) < threshold)
