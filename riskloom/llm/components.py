"""Connected components, computed within a task for small graphs or distributed for large ones."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from riskloom.sources.storage import materialize


def find_local_roots(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node id in each node's component, given the edges ``(left, right)``."""
    roots = np.arange(node_count)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in the edge list ``(left, right)``.

    Each component is identified by one of its nodes. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): each node merges into the neighbour with the lowest hash. This shrinks any graph
    by a constant factor, so the number of iterations is logarithmic. Neighbours are aggregated
    without collecting adjacency lists, and every iteration is materialized.
    """
    contractions = []
    edges_df = _materialize_components(edges_df)
    while not contractions or not edges_df.isEmpty():
        endpoints_df = edges_df.select(
            "left", "right", explode(array("left", "right")).alias("node")
        )
        hashed_endpoints = [
            struct(
                xxhash64(endpoint, lit(len(contractions))).alias("draw"),
                col(endpoint).alias("node"),
            )
            for endpoint in ("left", "right")
        ]
        lowest = least(*hashed_endpoints)
        mapping_df = _materialize_components(
            endpoints_df.groupBy("node").agg(
                min_by(lowest.node, lowest.draw).alias("component")
            )
        )
        contractions.append(mapping_df)
        edges_df = _relabel_nodes(
            _relabel_nodes(edges_df, "left", mapping_df), "right", mapping_df
        ).filter("left != right")
        canonical_edge = least("left", "right").alias("left"), greatest(
            "left", "right"
        ).alias("right")
        edges_df = _materialize_components(edges_df.select(*canonical_edge).distinct())
    components_df = contractions.pop()
    while contractions:
        components_df = _relabel_nodes(contractions.pop(), "component", components_df)
    return components_df


def _materialize_components(df: DataFrame) -> DataFrame:
    return materialize(df, "components")


def _relabel_nodes(df: DataFrame, column: str, mapping_df: DataFrame) -> DataFrame:
    """Replace node ids in ``column`` with their component ids, leaving unmapped nodes unchanged."""
    joined_df = df.join(
        mapping_df.select(col("node").alias(column), col("component").alias("into")),
        column,
        "left",
    )
    return joined_df.withColumn(column, coalesce("into", column)).drop("into")
