import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import queries, wand
from riskloom.llm.search import build_index, search
from riskloom.llm.top_k import TopKHits
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    data_folder,
    create_partitioned_df,
    generate_text,
    read_rows,
    with_conflicting_columns,
    tokenize,
)


def reference_search(rows, query_rows, k=10):
    term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if doc_id is not None
    ]
    doc_freqs = Counter(word for _, tf in term_freqs for word in tf)
    avg_doc_length = sum(tf.total() for _, tf in term_freqs) / len(term_freqs)
    idf = {
        word: math.log(1 + (len(term_freqs) - n + 0.5) / (n + 0.5))
        for word, n in doc_freqs.items()
    }
    hits = []
    for query_id, text in sorted(query_rows):
        terms, scores = set(tokenize(text)), []
        for doc_id, tf in term_freqs:
            length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
            score = math.fsum(
                idf[w] * 2.2 * tf[w] / (tf[w] + length_norm) for w in terms & tf.keys()
            )
            scores += [(-score, doc_id)] if score else []
        hits += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return hits


def assert_same_hits(df, expected):
    actual = sorted(map(tuple, df.collect()))
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], rel=1e-7, abs=1e-8
    )


def test_corpus_search_matches_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in read_rows("sf0.01", "documents")]
    expected = reference_search(rows, [row for row in rows if row[0] % 50 == 0])
    assert_same_hits(queries.similar_documents(spark, data_folder("sf0.01")), expected)


@pytest.mark.parametrize("shard_bytes", [6_000, 1_000_000])
def test_shards_and_query_blocks_merge_exactly_despite_ties(
    spark, many_tasks, shard_bytes
):
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 30)
    rows = [
        (n, duplicate_text if n % 3 == 0 else generate_text(rng, rng.randrange(1, 80)))
        for n in range(1200)
    ]
    query_rows = [*rows[::25], *((-n, generate_text(rng, 2)) for n in range(1, 20))]
    index = build_index(
        create_partitioned_df(spark, rows, partitions=2), shard_bytes=shard_bytes
    )
    assert_same_hits(
        search(index, create_partitioned_df(spark, query_rows), block_bytes=3000),
        reference_search(rows, query_rows),
    )


def test_wand_skips_full_scoring_for_most_documents():
    rng = random.Random(2)
    shard = wand.build_postings(
        np.arange(5000),
        pa.array([generate_text(rng, rng.randrange(20, 200)) for _ in range(5000)]),
    )
    query_postings = wand.build_postings(
        np.arange(30), pa.array([f"w1 w2 {generate_text(rng, 6)}" for _ in range(30)])
    )
    doc_freqs = dict(zip(shard.terms.to_pylist(), shard.lists.lengths))
    weights = np.array(
        [math.log(5001 / doc_freqs[term]) for term in query_postings.terms.to_pylist()]
    )
    length_norms = 0.3 + 0.9 * shard.lengths / shard.lengths.mean()
    query_block = wand.QueryBlock(query_postings.terms, weights, query_postings.lists)
    num_pivots = wand.search_shard(
        shard, length_norms, query_block, TopKHits(query_postings.ids, 10)
    )
    assert num_pivots < 0.15 * 5000 * 30


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (3, "one"),
        (20, generate_text(random.Random(3), 200_000) + " one"),
    ]
    df = with_conflicting_columns(create_partitioned_df(spark, rows))
    query_rows = {row for row in rows if row[0] is not None}
    assert_same_hits(search(build_index(df), df), reference_search(rows, query_rows))
    for no_text_df in (
        create_partitioned_df(spark, []),
        create_partitioned_df(spark, [(1, None)]),
    ):
        assert search(build_index(no_text_df), df).count() == 0
