import math

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.neighbours import (
    QuantizationSettings,
    IndexBlock,
    build_index,
    find_nearest_neighbours,
)
from tests.llm.support import (
    data_folder,
    create_partitioned_df,
    read_rows,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>"


def check_and_compute_recall(results, vectors, query_ids, k=10):
    """Validate scores and ranking, and return recall@k against an exact search."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    true_positives = 0
    for query_id in query_ids:
        distances = np.linalg.norm(matrix - vectors[query_id], axis=1)
        expected_ids = [
            vec_id for vec_id in ids[np.lexsort((ids, distances))] if vec_id != query_id
        ][:k]
        hits = sorted(
            (row.rank, row.score, row.vec_id)
            for row in results
            if row.query_id == query_id
        )
        assert [hit[0] for hit in hits] == list(range(1, k + 1))
        assert [hit[1:] for hit in hits] == sorted(hit[1:] for hit in hits)
        assert all(
            score == pytest.approx(math.dist(vectors[query_id], vectors[n]), rel=1e-12)
            for _, score, n in hits
        )
        true_positives += len(set(expected_ids) & {hit[2] for hit in hits})
    return true_positives / (k * len(query_ids))


def test_recall_on_sample_embeddings(spark):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows("sf0.1", "embeddings")
    }
    results = queries.nearest_vectors(spark, data_folder("sf0.1")).collect()
    assert (
        check_and_compute_recall(
            results, vectors, [vec_id for vec_id in vectors if vec_id % 100 == 0]
        )
        >= 0.98
    )


def test_recall_across_blocks_with_clustered_and_skewed_vectors(spark, many_tasks):
    rng = np.random.default_rng(1)
    matrix = (
        50
        + 4 * rng.normal(size=(8, 24))[rng.integers(8, size=1500)]
        + rng.normal(size=(1500, 24))
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = create_partitioned_df(spark, vectors.items(), SCHEMA)
    index = build_index(df, settings=QuantizationSettings(block_values=4000))
    results = find_nearest_neighbours(index, df.filter("vec_id % 25 = 0")).collect()
    assert check_and_compute_recall(results, vectors, range(0, 1500, 25)) >= 0.98


def test_distance_lower_bounds_hold_and_prune_most_vectors(spark):
    rng = np.random.default_rng(2)
    matrix = rng.normal(size=(3000, 64))
    query_vectors = rng.normal(size=(20, 64))
    index = build_index(
        create_partitioned_df(spark, enumerate(matrix.tolist()), SCHEMA, 1)
    )
    block = IndexBlock(
        index.blocks.first().asDict(), index.settings, index.component_type
    )
    lower_bounds = block.least_distances(query_vectors)
    exact_distances = np.linalg.norm(query_vectors[:, None] - block.vectors, axis=2)
    assert (lower_bounds <= exact_distances).mean() > 0.985
    assert (lower_bounds <= np.sort(exact_distances, axis=1)[:, 9:10]).mean() < 0.1


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (3, [1.0, 3.0]),
        (2, [1.0, -3.0]),
        (2, [1.0, -3.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    rows += [(None, [1.0, 0.5]), *enumerate(invalid_vectors, 10)]
    df = with_conflicting_columns(create_partitioned_df(spark, rows, SCHEMA))
    results = sorted(
        map(
            tuple,
            find_nearest_neighbours(
                build_index(df), df.filter("vec_id != 3")
            ).collect(),
        )
    )
    assert results == [
        (1, 1, 2, 3.0),
        (1, 2, 2, 3.0),
        (1, 3, 3, 3.0),
        (2, 1, 1, 3.0),
        (2, 2, 3, 6.0),
    ]
    empty_df = create_partitioned_df(spark, [], SCHEMA)
    assert find_nearest_neighbours(build_index(empty_df), empty_df).count() == 0
