"""Approximate nearest neighbours from randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

Each vector is quantized to the sign bits of its rotated residual from the block centroid, plus two
scalars: the residual's norm and the cosine similarity between the signs and the rotated residual.
Together they give an unbiased inner product estimate and an error bound. Exact distances are computed
only for vectors whose lower bound could beat a query's k-th best distance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, size
from pyspark.sql.types import FloatType

from riskloom.functions.columns import as_column
from riskloom.llm.buffers import Ragged, pack_row, iter_packed_rows, rebatch_by_size
from riskloom.llm.top_k import (
    HITS_SCHEMA,
    TopKHits,
    cross_join_blocks,
    merge_hits,
    partition_queries,
)
from riskloom.sources.storage import materialize

_INDEX_SCHEMA = "ids binary, centre binary, codes binary, radii binary, alignments binary, vectors binary"
_QUERIES_PER_CHUNK = 64


@dataclass(frozen=True)
class QuantizationSettings:
    # Lower-dimensional vectors are rotated into this many dimensions; the error scales as 1 / sqrt(bits).
    min_bits: int = 256
    # Width of the error bound in standard deviations. Higher values improve recall but rerank more vectors.
    confidence: float = 2.5
    # Vector components per index block and per query block.
    block_values: int = 1 << 21
    seed: int = 42

    def rotation(self, dimension: int) -> np.ndarray:
        """Return a uniformly random matrix with orthonormal rows and one column per bit."""
        num_bits = -(-max(dimension, self.min_bits) // 64) * 64
        q, r = np.linalg.qr(
            np.random.default_rng(self.seed).normal(size=(num_bits, dimension))
        )
        return (q * np.sign(np.diag(r))).T.astype(np.float32)


@dataclass(frozen=True)
class VectorIndex:
    blocks: DataFrame
    settings: QuantizationSettings
    component_type: type


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, element_type: str
) -> DataFrame:
    vector = as_column(vector_column).cast(f"array<{element_type}>")
    vectors = df.select(
        as_column(id_column).cast("long").alias("id"), vector.alias("vector")
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    return vectors.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )


def _iter_vector_blocks(
    batches: Iterator[pa.RecordBatch], block_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(ids, vectors)`` blocks of bounded size, grouped by vector dimension."""
    for batch in rebatch_by_size(batches, "vector", block_size):
        vectors = Ragged.of_lists(batch["vector"])
        for dimension in np.unique(vectors.lengths):
            indices = np.flatnonzero(vectors.lengths == dimension)
            yield batch["id"].to_numpy()[indices], vectors.take(indices).values.reshape(
                -1, dimension
            )


def _normalize_and_rotate(
    residuals: np.ndarray, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each residual's L2 norm and its rotated unit vector."""
    norms = np.linalg.norm(residuals, axis=1)
    return (
        norms,
        (residuals / np.where(norms > 0, norms, 1)[:, None]).astype(np.float32)
        @ rotation,
    )


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    settings: QuantizationSettings = QuantizationSettings(),
) -> VectorIndex:
    """Quantize all valid vectors and materialize the index without a shuffle.

    Rows are skipped if the id is null or the vector is null, empty, all zeros or contains a null or
    non-finite component. Duplicate rows are indexed separately.
    """
    is_float32 = vectors.schema[vector_column].dataType.elementType == FloatType()

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _iter_vector_blocks(batches, settings.block_values):
            centroid = matrix.mean(axis=0, dtype=np.float64)
            norms, directions = _normalize_and_rotate(
                matrix - centroid, settings.rotation(len(centroid))
            )
            alignments = np.abs(directions).sum(axis=1, dtype=np.float64) / np.sqrt(
                directions.shape[1]
            )
            yield pack_row(
                ids=ids,
                centre=centroid,
                codes=np.packbits(directions > 0, axis=1),
                radii=norms,
                alignments=np.where(alignments > 0, np.minimum(alignments, 1), 1),
                vectors=matrix,
            )

    valid_vectors = _filter_valid_vectors(
        vectors, id_column, vector_column, "float" if is_float32 else "double"
    )
    blocks = materialize(
        valid_vectors.mapInArrow(encode_batches, _INDEX_SCHEMA), "vector-index"
    )
    return VectorIndex(blocks, settings, np.float32 if is_float32 else np.float64)


class IndexBlock:
    """An index block deserialized for search."""

    def __init__(self, row: dict, settings: QuantizationSettings, component_type: type):
        self.ids = np.frombuffer(row["ids"], np.int64)
        self.centre = np.frombuffer(row["centre"])
        self.radii = np.frombuffer(row["radii"])
        self.vectors = np.frombuffer(row["vectors"], component_type).reshape(
            len(self.ids), -1
        )
        self.rotation = settings.rotation(len(self.centre))
        num_bits = self.rotation.shape[1]
        alignments = np.frombuffer(row["alignments"])
        codes = np.frombuffer(row["codes"], np.uint8).reshape(len(self.ids), -1)
        self.signs = np.unpackbits(codes, axis=1) * np.float32(2) - 1
        self.scales = self.radii / (alignments * np.sqrt(num_bits))
        self.errors = (
            settings.confidence
            * self.radii
            * np.sqrt((alignments**-2 - 1) / (num_bits - 1))
        )

    def least_distances(self, queries: np.ndarray) -> np.ndarray:
        """Return the estimated lower bound on the distance for each query-vector pair."""
        norms, directions = _normalize_and_rotate(queries - self.centre, self.rotation)
        max_products = (directions @ self.signs.T) * self.scales + self.errors
        # The small tolerance absorbs floating-point error when the error bound is zero.
        squared_distances = (norms[:, None] ** 2 + self.radii**2) * (
            1 - 1e-9
        ) - 2 * norms[:, None] * max_products
        return np.sqrt(np.maximum(squared_distances, 0))

    def distances(self, query: np.ndarray, indices: np.ndarray) -> np.ndarray:
        return np.sqrt(np.square(self.vectors[indices] - query).sum(axis=1))

    def search(self, queries: np.ndarray, top_hits: TopKHits) -> None:
        for start in range(0, len(queries), _QUERIES_PER_CHUNK):
            chunk_bounds = self.least_distances(
                queries[start : start + _QUERIES_PER_CHUNK]
            )
            for i, lower_bounds in enumerate(chunk_bounds, start):
                is_eligible = self.ids != top_hits.query_ids[i]
                threshold = top_hits.limits[i]
                if np.isinf(threshold) and is_eligible.sum() > top_hits.k:
                    shortlist = np.argpartition(
                        np.where(is_eligible, lower_bounds, np.inf), top_hits.k
                    )[: top_hits.k]
                    threshold = self.distances(queries[i], shortlist).max()
                indices = np.flatnonzero(is_eligible & (lower_bounds <= threshold))
                top_hits.offer(
                    np.full(len(indices), i),
                    self.distances(queries[i], indices),
                    self.ids[indices],
                )


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``(query_id, rank, <id>, score)``.

    ``score`` is the exact Euclidean distance in double precision, with ties broken by the smaller id.
    Candidates must have the query's dimension and a different id. Invalid queries return no rows, and
    queries are deduplicated by id, keeping the smallest vector.
    """
    settings = index.settings
    component_type = index.component_type

    def pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in _iter_vector_blocks(batches, settings.block_values):
            yield pack_row(query_ids=ids, queries=matrix)

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits_by_query_block: dict[int, TopKHits] = {}
        for row in iter_packed_rows(batches):
            ids = np.frombuffer(row["query_ids"], np.int64)
            matrix = np.frombuffer(row["queries"]).reshape(len(ids), -1)
            if matrix[0].nbytes == row["centre"].size:
                top_hits = hits_by_query_block.setdefault(ids[0], TopKHits(ids, k))
                IndexBlock(row, settings, component_type).search(matrix, top_hits)
        yield from (top_hits.to_batch() for top_hits in hits_by_query_block.values())

    valid_queries = _filter_valid_vectors(queries, id_column, vector_column, "double")
    partitioned = partition_queries(
        valid_queries, "vector", size("vector"), settings.block_values
    )
    query_blocks = materialize(
        partitioned.mapInArrow(pack_queries, "query_ids binary, queries binary"),
        "query-blocks",
    )
    hits = merge_hits(
        cross_join_blocks(index.blocks, query_blocks).mapInArrow(
            search_blocks, HITS_SCHEMA
        ),
        k,
    )
    return hits.toDF("query_id", "rank", id_column, "score")
