"""The abusive sentences here are synthetic test data."""

import random
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import levenshtein, queries
from riskloom.llm.abuse import Lexicon
from riskloom.llm.levenshtein import LexiconAutomaton, allowed_edits
from riskloom.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic, fit_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    data_folder,
    create_partitioned_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["nitwit", "blockhead", "dolt"]


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, a in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(target):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def reference_fuzzy_matches(terms, words):
    distances = (
        (w, t, edit_distance(word, term))
        for w, word in enumerate(words)
        for t, term in enumerate(terms)
    )
    return [
        [w, t, edits] for w, t, edits in distances if edits <= allowed_edits(terms[t])
    ]


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=10), max_size=8, unique=True),
    st.lists(st.text("abé😀", max_size=11), max_size=30),
)
def test_automaton_matches_brute_force_edit_distance(terms, words):
    words += [term[1:] for term in terms] + [f"b{term[:-1]}" for term in terms]
    matches = LexiconAutomaton(terms).matches(pa.array(words, pa.string()))
    assert sorted(matches.tolist()) == reference_fuzzy_matches(terms, words)


def test_state_cache_eviction_preserves_matches(monkeypatch):
    monkeypatch.setattr(levenshtein, "_MAX_ENTRIES", 10)
    monkeypatch.setattr(levenshtein, "_WORDS_AT_ONCE", 2)
    words = ["nitwt", "blokhed", "colt", "dot", "nit", "blockheads", "x"]
    assert sorted(
        LexiconAutomaton(INSULTS).matches(pa.array(words)).tolist()
    ) == reference_fuzzy_matches(INSULTS, words)


def score_texts(spark, model, texts):
    scored_df = with_conflicting_columns(
        create_partitioned_df(spark, enumerate(texts))
    ).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scored_df.collect())]


def test_flags_misspelled_insults_and_ignores_quotations(spark):
    toxic_texts = [
        "You nitwit, you BLOCKHEAD!",
        "what a n1twit,a blokhed and a d*lt",
        'He said "fine". Nitwit. Dolt, "ok" dolt',
    ]
    non_toxic_texts = [
        'She wrote "you nitwit, you blockhead" in the play.',
        "The word nitwit is old.",
        "A block of wit.",
    ]
    scores = score_texts(
        spark,
        ToxicityModel(Lexicon.of_terms(INSULTS)),
        toxic_texts + non_toxic_texts + EDGE_CASE_TEXTS,
    )
    assert [score >= THRESHOLD for score in scores] == [True] * 3 + [False] * (
        3 + len(EDGE_CASE_TEXTS)
    )


def test_learns_lexicon_counting_duplicate_documents_once(spark):
    rng = random.Random(1)

    def generate_document(is_toxic):
        return " ".join(
            f"{generate_text(rng, 15)} {rng.choice(INSULTS) if is_toxic else ''}"
            for _ in range(3)
        )

    rows = [(n, generate_document(n % 8 == 0)) for n in range(800)] + [
        (n, "a harmless aardvark, you dolt") for n in range(800, 900)
    ]
    rows += [(900 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "no id"),
        rows[1],
    ]
    labels = [
        (n, int(n % 8 == 0 and n < 800 or 800 <= n < 900)) for n in range(910)
    ] + [(None, 1), (1, None), (0, 0)]
    documents_df = with_conflicting_columns(create_partitioned_df(spark, rows))
    model = fit_toxicity(
        documents_df, create_partitioned_df(spark, labels, LABEL_SCHEMA)
    )
    weights = dict(zip(model.lexicon.terms, model.lexicon.weights))
    assert {term for term, weight in weights.items() if weight > 0.999} == set(INSULTS)
    assert "aardvark" not in weights
    long_toxic_text = f"{generate_text(rng, 100_000)} nitw1t blokhead dolt"
    assert [
        score >= THRESHOLD
        for score in score_texts(spark, model, [long_toxic_text, "harmless aardvark"])
    ] == [True, False]
    filtered_df = drop_toxic(documents_df, model)
    assert filtered_df.columns == documents_df.columns
    assert filtered_df.filter("doc_id < 800").count() == 701


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_scores_below_threshold_without_toxic_training_examples(spark, rows):
    model = fit_toxicity(
        create_partitioned_df(spark, rows),
        create_partitioned_df(spark, [(n, 0) for n, _ in rows], LABEL_SCHEMA),
    )
    assert all(
        0 <= score < THRESHOLD
        for score in score_texts(spark, model, ["you dolt", None])
    )
    assert drop_toxic(create_partitioned_df(spark, rows), model).count() == len(rows)


def test_held_out_f1_score_on_corpus(spark):
    labels = {row["doc_id"]: row["toxic"] for row in read_rows("sf0.1", "labels")}
    rows = queries.toxicity_scores(spark, data_folder("sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert all(
        row.predicted == (row.score >= 0.3) and 0 <= row.score <= 1 for row in rows
    )
    predictions_and_labels = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert (
        2 * predictions_and_labels.count((1, 1)) / sum(map(sum, predictions_and_labels))
        >= 0.95
    )
