import random

import numpy as np
import pytest
import xxhash

from riskloom.llm import queries, simhash
from riskloom.llm.components import connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    data_folder,
    create_partitioned_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    tokenize,
)


def reference_fingerprint(text):
    words = tokenize(text)
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_connected_components(edges):
    components = {}
    for left, right in edges:
        if components.get(left) is None or components.get(left) is not components.get(
            right
        ):
            merged = components.get(left, {left}) | components.get(right, {right})
            components.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, components.values()))


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_simhash_rows(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct = {fingerprint for _, fingerprint in fingerprints}
    components = reference_connected_components(
        [*find_near_duplicate_pairs(distinct, 2), *zip(distinct, distinct)]
    )
    canonical_ids = {
        fingerprint: min(
            (
                doc_id
                for doc_id, doc_fingerprint in fingerprints
                if doc_fingerprint in component and doc_id is not None
            ),
            default=None,
        )
        for component in components
        for fingerprint in component
    }
    return sorted(
        (
            (doc_id, f"{fingerprint:016x}", canonical_ids[fingerprint])
            for doc_id, fingerprint in fingerprints
        ),
        key=str,
    )


def test_corpus_near_duplicates_match_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_rows("sf0.01", "documents")]
    actual = queries.near_duplicates(spark, data_folder("sf0.01")).collect()
    assert sorted(map(tuple, actual), key=str) == reference_simhash_rows(rows)


@pytest.mark.parametrize("distance", [2, 3])
def test_tiling_skewed_partition_preserves_connected_components(
    spark, many_tasks, distance
):
    rng = random.Random(distance)
    fingerprints = set()
    for centre in (0, -1, rng.getrandbits(62)):
        for _ in range(200):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(63), rng.randrange(2, 6))
            )
            fingerprints.add(centre ^ flip_mask)
    fingerprints_df = create_partitioned_df(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    )
    edges = simhash.build_fingerprint_edges(
        fingerprints_df, distance, tile_side=8
    ).collect()
    assert reference_connected_components(edges) == reference_connected_components(
        find_near_duplicate_pairs(fingerprints, distance)
    )


def test_connected_components_on_long_chain_and_star_graph(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1400)]
        + [(-1, -2)] * 2
    )
    nodes_by_component = {}
    for row in connected_components(
        create_partitioned_df(spark, edges, "left long, right long")
    ).collect():
        nodes_by_component.setdefault(row.component, set()).add(row.node)
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == reference_connected_components(edges)


def make_edge_case_rows():
    long_text = generate_text(random.Random(1), 200_000)
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (21, long_text.upper() + " more"),
        (3, "one"),
        (3, "the same id with another text"),
        (None, "one"),
        (None, "a text that only a null id has"),
    ]


def test_handles_edge_case_rows(spark):
    actual = simhash.group_near_duplicates(
        with_conflicting_columns(create_partitioned_df(spark, make_edge_case_rows()))
    ).collect()
    assert sorted(map(tuple, actual), key=str) == reference_simhash_rows(
        make_edge_case_rows()
    )
    assert simhash.group_near_duplicates(create_partitioned_df(spark, [])).count() == 0


def test_deduplication_keeps_one_row_per_group(spark):
    documents_df = with_conflicting_columns(
        create_partitioned_df(spark, make_edge_case_rows())
    )
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        0,
        20,
        3,
        3,
        4,
        5,
        6,
        7,
        None,
    ]
