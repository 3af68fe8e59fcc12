"""Block-max WAND (Ding and Suel, 2011) over one shard, vectorized across a block of queries.

Documents are scanned in blocks, and each query uses its k-th best score as its pruning threshold.
A long posting list is first approximated by its maximum impact in the block. A query skips the block
if its score upper bound is below the threshold. Otherwise a document becomes a pivot if the block
maxima of the lists containing it reach the threshold, and only pivots are fully scored. Short lists
have only one or two postings per block, which are their own maxima, so they are added directly.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.buffers import (
    Ragged,
    dictionary_encode_words,
    lengths_to_offsets,
    slice_by_budget,
)
from riskloom.llm.top_k import TopKHits

BLOCK_DOCUMENTS = 128

# A posting list is long if it covers over this fraction of the shard; the cap bounds the per-block matrices.
_LONG_LIST_FRACTION = 0.04
_MAX_LONG_LISTS = 4096
# Impacts are quantized to this step, so sums are exact and identical texts tie in any shard.
_IMPACT_QUANTIZATION_STEP = 2.0**-30
# Upper bounds are summed in float32, so inflate them by more than the worst-case rounding error.
_ROUNDING_SAFETY_FACTOR = 1.001
_POSTINGS_PER_CHUNK = 1 << 17


class Postings(NamedTuple):
    """An inverted index over a batch of texts: each term's posting list and term frequencies."""

    ids: np.ndarray
    lengths: np.ndarray
    terms: pa.Array
    lists: Ragged
    counts: np.ndarray


def build_postings(ids: np.ndarray, texts: pa.Array) -> Postings:
    """Build an inverted index, ordering texts by most frequent term and length to keep block maxima low."""
    terms, encoded = dictionary_encode_words(texts)
    pairs, term_freqs = np.unique(
        encoded.values.astype(np.int64) << 32 | encoded.owners, return_counts=True
    )
    term_ids = pairs >> 32
    doc_indices = pairs & 0xFFFFFFFF
    doc_freqs = np.bincount(term_ids, minlength=len(terms))
    top_term_keys = np.zeros(len(ids), np.int64)
    np.maximum.at(top_term_keys, doc_indices, term_freqs << 32 | doc_freqs[term_ids])
    order = np.lexsort((-encoded.lengths, -(top_term_keys & 0xFFFFFFFF)))
    sorted_positions = np.argsort(order).astype(np.int32)
    posting_lists = Ragged(sorted_positions[doc_indices], lengths_to_offsets(doc_freqs))
    return Postings(
        ids[order],
        encoded.lengths[order],
        terms,
        posting_lists,
        term_freqs.astype(np.int32),
    )


class QueryBlock(NamedTuple):
    """A block of queries indexed by term: each term's corpus-wide weight and the queries containing it."""

    terms: pa.Array
    weights: np.ndarray
    lists: Ragged


def _split_postings_by_block(
    doc_indices: np.ndarray, num_blocks: int, *columns: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Split postings into one ``(document positions within the block, *columns)`` tuple per block."""
    block_ids, positions = np.divmod(doc_indices, BLOCK_DOCUMENTS)
    order = np.argsort(block_ids.astype(np.min_scalar_type(num_blocks)), kind="stable")
    boundaries = lengths_to_offsets(np.bincount(block_ids, minlength=num_blocks))[1:-1]
    return list(
        zip(*(np.split(column[order], boundaries) for column in (positions, *columns)))
    )


def search_shard(
    shard: Postings, length_norms: np.ndarray, queries: QueryBlock, top_hits: TopKHits
) -> int:
    """Add the shard's best documents to ``top_hits``, with negated scores as costs, and return the pivot count.

    A posting's impact is ``weight * tf / (tf + length_norm)``, using its term's weight and its document's norm.
    """
    query_term_ids = pc.index_in(shard.terms, queries.terms).fill_null(-1).to_numpy()
    doc_freqs = np.where(query_term_ids >= 0, shard.lists.lengths, 0)
    long_lists = np.flatnonzero(doc_freqs > _LONG_LIST_FRACTION * len(shard.ids))
    long_lists = long_lists[np.argsort(-doc_freqs[long_lists])[:_MAX_LONG_LISTS]]
    long_list_ids = np.full(len(query_term_ids), -1, np.int32)
    long_list_ids[long_lists] = np.arange(len(long_lists))
    queries_by_term = queries.lists.take(query_term_ids[long_lists])
    term_query_mask = np.zeros((len(long_lists), len(top_hits.query_ids)), bool)
    term_query_mask[queries_by_term.owners, queries_by_term.values] = True

    term_ids, list_ids = (
        np.repeat(values, shard.lists.lengths)
        for values in (query_term_ids, long_list_ids)
    )
    num_blocks = -(-len(shard.ids) // BLOCK_DOCUMENTS)

    def build_block_postings(
        mask: np.ndarray, keys: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        doc_indices = shard.lists.values[mask]
        term_freqs = shard.counts[mask]
        impacts = (
            queries.weights[term_ids[mask]]
            * term_freqs
            / (term_freqs + length_norms[doc_indices])
        )
        return _split_postings_by_block(
            doc_indices,
            num_blocks,
            keys[mask],
            np.ceil(impacts / _IMPACT_QUANTIZATION_STEP) * _IMPACT_QUANTIZATION_STEP,
        )

    num_pivots = 0
    block_postings = zip(
        build_block_postings((term_ids >= 0) & (list_ids < 0), term_ids),
        build_block_postings(list_ids >= 0, list_ids),
    )
    for block, (short_postings, long_postings) in enumerate(block_postings):
        doc_ids = shard.ids[block * BLOCK_DOCUMENTS : (block + 1) * BLOCK_DOCUMENTS]
        partial_scores = _score_short_lists(
            *short_postings, queries.lists, len(doc_ids), len(top_hits.query_ids)
        )
        num_pivots += _search_block(
            doc_ids, partial_scores, *long_postings, term_query_mask, top_hits
        )
    return num_pivots


def _score_short_lists(
    positions: np.ndarray,
    term_ids: np.ndarray,
    impacts: np.ndarray,
    queries_by_term: Ragged,
    num_docs: int,
    num_queries: int,
) -> np.ndarray:
    """Sum the impacts from short posting lists into a document-by-query score matrix."""
    scores = np.zeros(num_docs * num_queries)
    query_counts = (
        queries_by_term.offsets[term_ids + 1] - queries_by_term.offsets[term_ids]
    )
    for chunk in slice_by_budget(query_counts, _POSTINGS_PER_CHUNK):
        flat_indices = np.repeat(
            positions[chunk].astype(np.intp) * num_queries, query_counts[chunk]
        )
        flat_indices += queries_by_term.take(term_ids[chunk]).values
        np.add.at(scores, flat_indices, np.repeat(impacts[chunk], query_counts[chunk]))
    return scores.reshape(num_docs, num_queries)


def _search_block(
    doc_ids: np.ndarray,
    partial_scores: np.ndarray,
    positions: np.ndarray,
    list_ids: np.ndarray,
    list_impacts: np.ndarray,
    term_query_mask: np.ndarray,
    top_hits: TopKHits,
) -> int:
    block_lists, list_ids = np.unique(list_ids, return_inverse=True)
    impacts = np.zeros((len(doc_ids), len(block_lists)))
    impacts[positions, list_ids] = list_impacts
    maxima = (impacts.max(axis=0) * _ROUNDING_SAFETY_FACTOR).astype(np.float32)
    thresholds = np.maximum(-top_hits.limits, _IMPACT_QUANTIZATION_STEP)
    term_query_mask = term_query_mask[block_lists]

    active_queries = np.flatnonzero(
        partial_scores.max(axis=0) + np.einsum("l,lq->q", maxima, term_query_mask)
        >= thresholds
    )
    term_query_mask = term_query_mask.take(active_queries, axis=1)
    partial_scores = partial_scores.take(active_queries, axis=1)
    is_pivot = (
        partial_scores + ((impacts > 0) * maxima) @ term_query_mask.astype(np.float32)
        >= thresholds[active_queries]
    )

    pivot_docs = np.flatnonzero(is_pivot.any(axis=1))
    pivot_queries = np.flatnonzero(is_pivot.any(axis=0))
    scores = partial_scores[pivot_docs].take(pivot_queries, axis=1) + impacts[
        pivot_docs
    ] @ term_query_mask.take(pivot_queries, axis=1)
    min_scores = thresholds[active_queries[pivot_queries]]
    if len(pivot_docs) > top_hits.k:
        queries_over_k = np.flatnonzero((scores >= min_scores).sum(axis=0) > top_hits.k)
        min_scores[queries_over_k] = np.partition(
            scores[:, queries_over_k], -top_hits.k, axis=0
        )[-top_hits.k]
    hit_rows, hit_columns = np.nonzero(scores >= min_scores)
    top_hits.offer(
        active_queries[pivot_queries[hit_columns]],
        -scores[hit_rows, hit_columns],
        doc_ids[pivot_docs[hit_rows]],
    )
    return np.count_nonzero(is_pivot)
