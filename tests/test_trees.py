"""Test tree evaluation and Shapley values against reference implementations on synthetic data."""

import random
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.functions.arrays import rechunk_batches, to_lists, to_matrix
from riskloom.functions.trees import Node, predict_margins
from riskloom.operators.relational import create_literal_df
from riskloom.operators.scoring import predict_oof_margin
from riskloom.sources.models import load_models, build_model_table

FEATURE_VALUES = [np.nan, 0.0, 1.0, 2.0, 3.0]


def split(feature, threshold, left, right):
    return Node(feature, threshold, True, left, right)


def leaf(value):
    return Node(leaf_value=value)


SMALL_MODEL = [
    [
        split("b", 0.4, 1, 2),
        split("c", 0.5, 3, 4),
        leaf(-3.0),
        leaf(-0.375),
        leaf(-2.25),
    ],
    [split("a", 0.5, 1, 2), leaf(0.25), split("b", 0.7, 3, 4), leaf(-0.5), leaf(-1.0)],
    [split("c", 0.6, 1, 2), split("c", 0.2, 3, 4), leaf(-0.5), leaf(0.5), leaf(0.125)],
]


def generate_tree_nodes(rng: random.Random, features, chain: bool = False):
    nodes = [leaf(rng.uniform(-1, 1))]
    leaf_indices = [0]
    for feature in features:
        split_index = leaf_indices.pop(
            -1 if chain else rng.randrange(len(leaf_indices))
        )
        threshold = 0.0 if chain else rng.choice(FEATURE_VALUES[1:])
        nodes[split_index] = Node(
            feature, threshold, rng.random() < 0.5, len(nodes), len(nodes) + 1
        )
        leaf_indices += [len(nodes), len(nodes) + 1]
        nodes += [leaf(rng.uniform(-1, 1)), leaf(rng.uniform(-1, 1))]
    return nodes


def reference_margin(model, row: dict) -> float:
    total = 0.0
    for tree in model:
        node = tree[0]
        while node.feature is not None:
            value = row[node.feature]
            go_left = node.missing_left if np.isnan(value) else value <= node.threshold
            node = tree[node.left_node if go_left else node.right_node]
        total += node.leaf_value
    return total


def reference_shapley_values(model, features, row, background) -> list[float]:
    def evaluate_coalition(coalition) -> float:
        masked_rows = np.where(
            [name in coalition for name in features], row, background.T
        )
        return np.mean(
            [
                reference_margin(model, dict(zip(features, values)))
                for values in masked_rows
            ]
        )

    num_features = len(features)
    coalitions = (
        coalition
        for size in range(num_features + 1)
        for coalition in combinations(features, size)
    )
    coalition_values = {
        frozenset(coalition): evaluate_coalition(coalition) for coalition in coalitions
    }
    return [
        sum(
            (coalition_values[coalition | {name}] - coalition_values[coalition])
            / (num_features * comb(num_features - 1, len(coalition)))
            for coalition in coalition_values
            if name not in coalition
        )
        for name in features
    ]


def generate_feature_matrix(rng: random.Random, features, num_rows: int) -> np.ndarray:
    return np.array([rng.choices(FEATURE_VALUES, k=num_rows) for _ in features])


@settings(max_examples=40, deadline=None, database=None)
@given(st.integers(0, 10**6), st.sampled_from([0, 1, 5, 33, 200]))
def test_margins_match_reference_tree_traversal(seed, num_splits):
    rng, features = random.Random(seed), list("abcd")
    model = [
        generate_tree_nodes(rng, rng.choices(features, k=num_splits)) for _ in range(3)
    ]
    feature_matrix = generate_feature_matrix(rng, features, 30)
    expected = [
        reference_margin(model, dict(zip(features, row))) for row in feature_matrix.T
    ]
    assert (
        predict_margins(model, dict(zip(features, feature_matrix)), 30).tolist()
        == expected
    )


def test_models_round_trip_through_model_table(spark):
    models = {2: SMALL_MODEL, 5: [[leaf(1.0)], *SMALL_MODEL]}
    model_df = build_model_table(spark, "small", models).repartition(3)
    assert load_models(model_df, "small") == models
    with pytest.raises(LookupError, match="no saved 'small' model of fold 3"):
        load_models(model_df, "small", 3)


def test_predict_oof_margin_raises_when_fold_has_no_model(spark):
    df = create_literal_df(
        spark, [(4, 0.0, 0.0, 0.0)], "fold int, a double, b double, c double"
    )
    with pytest.raises(Exception, match="no model for fold 4"):
        df.select(predict_oof_margin({1: SMALL_MODEL})).collect()


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 9), max_size=8), st.integers(1, 7))
def test_rechunk_batches_preserves_rows_and_order(batch_sizes, max_rows):
    matrix = np.arange(2.0 * sum(batch_sizes)).reshape(2, -1)
    full_batch = pa.record_batch({"values": to_lists(matrix)})
    batches = [
        full_batch.slice(sum(batch_sizes[:i]), size)
        for i, size in enumerate(batch_sizes)
    ]
    chunks = [
        to_matrix(batch["values"], 2) for batch in rechunk_batches(batches, max_rows)
    ]
    assert all(chunk.shape[1] == max_rows for chunk in chunks[:-1])
    assert np.hstack([matrix[:, :0], *chunks]).tolist() == matrix.tolist()
