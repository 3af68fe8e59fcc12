"""Data structures and batch inference for boosted-tree models."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np


class Node(NamedTuple):
    """A tree node. Leaves set only ``leaf_value``; split nodes set all the other fields.

    A row goes left if its value is at most the threshold, or is missing and ``missing_left`` is
    set. Children are indices into the tree's node list, with the root at index 0.
    """

    feature: str | None = None
    threshold: float | None = None
    missing_left: bool | None = None
    left_node: int | None = None
    right_node: int | None = None
    leaf_value: float | None = None


Tree = Sequence[Node]
# The trees of a model in boosting order. A row's leaf values sum to its margin (log-odds).
Model = Sequence[Tree]
# A columnar batch of rows: one array per feature, with NaN for missing values.
Batch = Mapping[str, np.ndarray]


def get_split_features(models: Iterable[Model]) -> list[str]:
    """Return the sorted names of the features that any of the models splits on."""
    nodes = (node for model in models for tree in model for node in tree)
    return sorted({node.feature for node in nodes if node.feature is not None})


def goes_left(node: Node, batch: Batch) -> np.ndarray:
    values = batch[node.feature]
    return ~(values > node.threshold) if node.missing_left else values <= node.threshold


def predict_leaf_indices(
    tree: Tree,
    batch: Batch,
    num_rows: int,
    split_predicate: Callable[[Node, Batch], np.ndarray] = goes_left,
) -> np.ndarray:
    """Return the index of the leaf node that each row reaches.

    Every split is evaluated on the whole batch at once. This takes more comparisons than per-row
    traversal, but they are contiguous and branchless, which makes it several times faster.
    """
    index_type = np.min_scalar_type(len(tree)).type
    leaf_indices = np.zeros(num_rows, index_type)
    stack = [(0, np.ones(num_rows, bool))]
    while stack:
        node_index, node_mask = stack.pop()
        node = tree[node_index]
        if node.feature is None:
            leaf_indices += node_mask.view(np.uint8) * index_type(node_index)
        else:
            left_mask = node_mask & split_predicate(node, batch)
            stack += [
                (node.left_node, left_mask),
                (node.right_node, node_mask ^ left_mask),
            ]
    return leaf_indices


def predict_leaf_values(
    model: Model,
    batch: Batch,
    num_rows: int,
    split_predicate: Callable[[Node, Batch], np.ndarray] = goes_left,
) -> Iterator[np.ndarray]:
    """Yield an array of per-row leaf values for each tree."""
    for tree in model:
        leaf_values = np.array([node.leaf_value or 0.0 for node in tree])
        yield leaf_values.take(
            predict_leaf_indices(tree, batch, num_rows, split_predicate)
        )


def predict_margins(model: Model, batch: Batch, num_rows: int) -> np.ndarray:
    return sum(predict_leaf_values(model, batch, num_rows), np.zeros(num_rows))
