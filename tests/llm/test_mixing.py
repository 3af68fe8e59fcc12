import math
import random
from collections import Counter

import pytest

from riskloom.llm import mixing, queries
from riskloom.llm.mixing import MixSettings, golden_stride, plan_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    data_folder,
    create_partitioned_df,
    generate_text,
    read_rows,
    uses_python_udf,
    with_conflicting_columns,
    tokenize,
)

SCHEMA = "doc_id long, text string, source string"


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(sources)}
    targets = {}
    while True:
        scale_factor = (1.5 * sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            name
            for name in weights
            if scale_factor * weights[name] > 2 * source_sizes[name]
        ]
        if not capped_sources:
            return targets | {
                name: scale_factor * weight for name, weight in weights.items()
            }
        for name in capped_sources:
            targets[name] = 2 * source_sizes[name]
            del weights[name]


def assert_usage_matches_targets(usage, rows):
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, source in rows:
        source_sizes[source] += len(tokenize(text))
    targets = reference_targets(source_sizes)
    assert Counter((row.doc_id, row.size) for row in usage) == Counter(
        (n, len(tokenize(t))) for n, t, _ in rows
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[name] - target) <= 0.5001 for name, target in targets.items()
    )


def generate_documents(count=300):
    rng = random.Random(1)
    sources = ["hot"] * 5 + ["B", "a", "é", "😀", "Ａ", "", None]
    return [
        (n, generate_text(rng, rng.randrange(1, 90)), rng.choice(sources))
        for n in range(count)
    ]


def test_corpus_mix_meets_targets_without_python_udfs(spark):
    usage = queries.source_mix(spark, data_folder("sf0.01"))
    assert not uses_python_udf(usage)
    assert_usage_matches_targets(
        usage.collect(),
        [
            (r["doc_id"], r["text"], r["source"])
            for r in read_rows("sf0.01", "documents")
        ],
    )


def test_mix_handles_edge_cases_and_is_deterministic_across_query_plans(
    spark, monkeypatch
):
    rows = (
        generate_documents()
        + [(None, text, "a") for text in EDGE_CASE_TEXTS]
        + [(5, "said twice", "B")] * 2
    )
    rows += [(900, None, "only empty"), (901, "very long " * 5000, "a")]
    usage = (
        plan_mix(with_conflicting_columns(create_partitioned_df(spark, rows, SCHEMA)))
        .usage()
        .collect()
    )
    assert_usage_matches_targets(usage, rows)
    monkeypatch.setattr(mixing, "is_small", lambda df: False)
    assert Counter(
        plan_mix(create_partitioned_df(spark, rows[::-1], SCHEMA, 7)).usage().collect()
    ) == Counter(usage)


def test_every_schedule_prefix_preserves_source_proportions(spark):
    rows = generate_documents()
    documents = with_conflicting_columns(create_partitioned_df(spark, rows, SCHEMA))
    mix = plan_mix(documents, MixSettings(block_words=16))
    source_by_doc_id = {doc_id: source for doc_id, _, source in rows}
    slots = {}
    for segment in mix.schedule().orderBy("slot", "position").collect():
        source, word_count = slots.get(
            segment.slot, (source_by_doc_id[segment.doc_id], 0)
        )
        assert (source, word_count) == (
            source_by_doc_id[segment.doc_id],
            segment.position,
        )
        slots[segment.slot] = source, word_count + segment.words
    assert list(slots) == list(range(len(slots)))
    assert (
        max(
            Counter(
                source for source, word_count in slots.values() if word_count != 16
            ).values()
        )
        == 1
    )
    totals = Counter(source for source, _ in slots.values())
    running_counts = Counter()
    for slot, (source, _) in slots.items():
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - (slot + 1) * total / len(slots)) < 4
            for name, total in totals.items()
        )

    expected_copies = {
        row.doc_id: math.floor(row.taken / row.size + 0.5)
        for row in mix.usage().collect()
    }
    assert mix.rows().columns == documents.columns
    assert Counter(row[:3] for row in mix.rows().collect()) == Counter(
        {row: expected_copies[row[0]] for row in rows}
    )


def test_mix_handles_explicit_source_weights_and_empty_input(spark):
    rows = [(n, "ten words " * 5, "abc"[n % 3]) for n in range(30)]
    usage = plan_mix(
        create_partitioned_df(spark, rows, SCHEMA),
        MixSettings({"a": 3, "b": 1}, budget=0.4),
    ).usage()
    assert dict(usage.groupBy("source").sum("taken").collect()) == {
        "a": 90,
        "b": 30,
        "c": 0,
    }
    empty_mix = plan_mix(create_partitioned_df(spark, [], SCHEMA))
    assert empty_mix.usage().count() == empty_mix.rows().count() == 0


def test_stride_is_coprime_with_slot_count():
    assert all(
        math.gcd(golden_stride(num_slots), num_slots) == 1
        for num_slots in [*range(1, 400), 10**10, 30030 * 17]
    )
