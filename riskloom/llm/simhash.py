"""Near-duplicate detection using SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. They are
indexed by (position, byte), co-occurrences are counted across the posting lists, and pairs that
reach that threshold are verified by exact Hamming distance.

Indexing on one byte alone would put 1/256 of the corpus in each posting list. The index is therefore
partitioned by blocking masks: sets of byte positions chosen so that every similar pair matches
exactly under at least one mask. Fingerprints are deduplicated before indexing, and oversized
partitions are split into tiles without losing any pairs.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from riskloom.functions.columns import as_column
from riskloom.llm.buffers import (
    Ragged,
    concat_ranges,
    find_run_starts,
    rebatch_by_size,
    slice_by_budget,
    split_words,
)
from riskloom.llm.components import connected_components, find_local_roots
from riskloom.llm.frames import select_id_and_text, lookup_rows_by_key, sanitize_text
from riskloom.operators.relational import join_rollup_salted, broadcast_if_small
from riskloom.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
TILE_SIZE = 512

_FINGERPRINT_BYTES = 8
_PAIRS_PER_BATCH = 1 << 20


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, offsets = split_words(texts)
    delimited_words = Ragged.of_bytes(pc.binary_join_element_wise(words, "", " "))
    word_counts = np.diff(offsets)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    shingle_starts = concat_ranges(offsets[:-1], shingle_counts)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(word_counts, shingle_words), shingle_counts
    )
    data = delimited_words.values.tobytes()
    digest = xxhash.xxh64_intdigest
    spans = zip(
        delimited_words.offsets[shingle_starts].data,
        (delimited_words.offsets[shingle_ends] - 1).data,
    )
    hashes = np.fromiter(
        (digest(data[start:end], HASH_SEED) for start, end in spans),
        "<u8",
        len(shingle_starts),
    )

    has_shingles = shingle_counts > 0
    text_starts = (np.cumsum(shingle_counts) - shingle_counts)[has_shingles]
    fingerprints = np.zeros(len(shingle_counts), np.uint64)
    for position, column in enumerate(
        hashes.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES).T.copy()
    ):
        for bit in range(8):
            bit_counts = np.add.reduceat(
                (column >> bit) & 1, text_starts, dtype=np.uint32
            )
            fingerprints[has_shingles] |= (
                bit_counts > shingle_counts[has_shingles] // 2
            ).astype(np.uint64) << (8 * position + bit)
    return fingerprints.view(np.int64)


def _with_fingerprints(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the ``text`` column with ``fingerprint``, its SimHash as a signed 64-bit integer."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            fingerprints = pa.array(_compute_fingerprints(batch["text"], shingle_words))
            yield batch.drop_columns("text").append_column("fingerprint", fingerprints)

    schema = texts.drop("text").withColumn("fingerprint", lit(None).cast("long")).schema
    return materialize(texts.mapInArrow(fingerprint_batches, schema), "fingerprints")


def _build_blocking_masks(max_distance: int) -> np.ndarray:
    """Split the bytes into ``d + 2`` groups and return a mask for each pair of groups.

    Fingerprints within Hamming distance ``d`` match exactly in at least two groups.
    """
    if not 0 <= max_distance <= _FINGERPRINT_BYTES - 2:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 2}")
    groups = np.array_split(
        np.eye(_FINGERPRINT_BYTES, dtype=np.uint8) * 0xFF, max_distance + 2
    )
    masks = [np.concatenate(pair).max(axis=0) for pair in combinations(groups, 2)]
    return np.array(masks).view("<i8").ravel()


def _find_similar_pairs(
    tiles: np.ndarray, fingerprints: np.ndarray, masks: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of same-tile pairs that pass the count filter and the Hamming distance check."""
    fingerprint_bytes, mask_bytes = (
        array.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)
        for array in (fingerprints, masks)
    )
    candidate_pairs = []
    for position in range(_FINGERPRINT_BYTES):
        postings = np.flatnonzero(mask_bytes[:, position] == 0)
        keys = tiles[postings] * 256 + fingerprint_bytes[postings, position]
        order = np.argsort(keys, kind="stable")
        keys, postings = keys[order], postings[order]
        next_indices = np.arange(1, len(keys) + 1)
        pair_counts = np.searchsorted(keys, keys, side="right") - next_indices
        candidate_pairs.append(
            np.repeat(postings, pair_counts) * len(fingerprints)
            + postings[concat_ranges(next_indices, pair_counts)]
        )
    pairs, match_counts = np.unique(np.concatenate(candidate_pairs), return_counts=True)
    left, right = np.divmod(pairs, len(fingerprints))
    meets_threshold = (
        match_counts + np.count_nonzero(mask_bytes, axis=1)[left]
        >= _FINGERPRINT_BYTES - max_distance
    )
    left = left[meets_threshold]
    right = right[meets_threshold]
    within_distance = (
        np.bitwise_count((fingerprints[left] ^ fingerprints[right]).view(np.uint64))
        <= max_distance
    )
    return left[within_distance], right[within_distance]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch tile-sorted input to bound the number of pairs per batch without splitting any tile."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts = find_run_starts(batch["tile"].to_numpy())
        for tile_slice in slice_by_budget(np.diff(starts) ** 2, _PAIRS_PER_BATCH):
            yield batch[starts[tile_slice.start] : starts[tile_slice.stop]]
        pending = [batch[start:] for start in starts[-1:]]
    yield from pending


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return ``(left, right)`` edges with the same connected components as the full similarity graph.

    ``distinct_fingerprints`` must be materialized, with one row per ``fingerprint``. Instead of all
    pairs, each tile emits at most one edge per member, linking it to the root of its local component.
    """
    masks = F.array(
        *(
            lit(mask).cast("long")
            for mask in _build_blocking_masks(max_distance).tolist()
        )
    )
    members = distinct_fingerprints.select(
        "fingerprint", explode(masks).alias("mask")
    ).withColumn(
        "partition", xxhash64("mask", col("fingerprint").bitwiseAND(col("mask")))
    )
    bucket_counts = members.groupBy("partition").agg(
        ceil(count("*") / tile_side).alias("sides")
    )
    members = members.join(
        broadcast_if_small(bucket_counts.filter("sides > 1")), "partition", "left"
    )
    num_buckets = coalesce("sides", lit(1))
    bucket = pmod(xxhash64("fingerprint"), num_buckets)
    other_bucket = col("other")
    tiled = members.withColumn(
        "other", explode(sequence(lit(0), num_buckets - 1))
    ).select(
        xxhash64(
            "partition", least(bucket, other_bucket), greatest(bucket, other_bucket)
        ).alias("tile"),
        "fingerprint",
        "mask",
    )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            tiles, fingerprints, row_masks = (
                column.to_numpy() for column in batch.columns
            )
            tile_indices = np.unique(tiles, return_inverse=True)[1]
            roots = fingerprints[
                find_local_roots(
                    len(fingerprints),
                    *_find_similar_pairs(
                        tile_indices, fingerprints, row_masks, max_distance
                    ),
                )
            ]
            yield pa.record_batch(
                {
                    "left": roots[roots != fingerprints],
                    "right": fingerprints[roots != fingerprints],
                }
            )

    sorted_tiles = tiled.repartition("tile").sortWithinPartitions("tile", "fingerprint")
    return sorted_tiles.mapInArrow(emit_edges, "left long, right long").distinct()


def _min_key_per_component(
    fingerprints: DataFrame, key_column: str, max_distance: int, tile_side: int
) -> DataFrame:
    """Return ``(fingerprint, first)``, where ``first`` is the minimum key in the connected component."""
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(key_column).alias("first")),
        "fingerprints",
    )
    components = connected_components(
        build_fingerprint_edges(distinct_fingerprints, max_distance, tile_side)
    )
    members = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        ),
        "components",
    )
    min_keys = members.groupBy("component").agg(F.min("first").alias("first_linked"))
    members = join_rollup_salted(
        members.drop("first"), "component", min_keys, ["fingerprint"]
    )
    return distinct_fingerprints.join(members, "fingerprint", "left").select(
        "fingerprint", coalesce("first_linked", "first").alias("first")
    )


def group_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return the id, hex ``fingerprint`` and near-duplicate ``component_id`` of each input row.

    A fingerprint bit is set if it is set in the XXH64 hashes of over half of the text's shingles; a
    text shorter than ``shingle_words`` is a single shingle. ``component_id`` is the smallest id in the
    connected component formed by linking fingerprints within Hamming distance ``max_distance``.
    Null, empty and blank texts have fingerprint zero and are grouped like any other. Rows with a null
    id are included but never supply a component id, and duplicate rows get identical results.
    """
    fingerprints = _with_fingerprints(
        select_id_and_text(documents, id_column, text_column), shingle_words
    )
    groups = _min_key_per_component(fingerprints, "id", max_distance, tile_side)
    return join_rollup_salted(fingerprints, "fingerprint", groups, ["id"]).select(
        col("id").alias(id_column),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``group_near_duplicates``, with all columns unchanged.

    The row with the smallest id is kept, with null ids ordered last. Ties are broken by a hash of
    the text; if both match, an arbitrary one of those rows is kept.
    """
    sort_id = coalesce(as_column(id_column).cast("long"), lit(np.iinfo(np.int64).max))
    key = struct(
        sort_id.alias("id"), xxhash64(as_column(text_column)).alias("text")
    ).alias("key")
    fingerprints = _with_fingerprints(
        documents.select(key, sanitize_text(text_column).alias("text")), shingle_words
    )
    min_keys = _min_key_per_component(
        fingerprints, "key", max_distance, TILE_SIZE
    ).select(col("first").alias("key"))
    return lookup_rows_by_key(documents, key, min_keys.distinct()).select("row.*")
