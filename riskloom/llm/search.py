"""Exact top-k BM25 search over a sharded inverted index.

Each task indexes its input into shards of bounded size, so postings are never shuffled and every
posting list fits in a task. Document frequencies and the mean document length are aggregated over
all shards and sent to each with the queries. Scoring is therefore consistent across shards, and
merging the per-shard top-k results is exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    log1p,
    octet_length,
    posexplode,
    struct,
)

from riskloom.llm import wand
from riskloom.llm.buffers import (
    Ragged,
    lengths_to_offsets,
    pack_row,
    iter_packed_rows,
    rebatch_by_size,
)
from riskloom.llm.frames import select_id_and_text
from riskloom.llm.top_k import (
    HITS_SCHEMA,
    TopKHits,
    cross_join_blocks,
    merge_hits,
    partition_queries,
)
from riskloom.sources.storage import materialize

SHARD_BYTES = 10 << 20

_SHARD_SCHEMA = "ids binary, lengths array<long>, terms array<string>, sizes array<int>, documents binary, counts binary"
_QUERY_SCHEMA = "query_ids array<long>, query_terms array<string>, query_sizes binary, askers binary"


@dataclass(frozen=True)
class TextIndex:
    shards: DataFrame
    documents: int
    mean_length: float


def _select_valid_texts(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return select_id_and_text(df, id_column, text_column).filter(col("id").isNotNull())


def _invert_batches(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[wand.Postings]:
    for batch in rebatch_by_size(batches, budget=batch_bytes):
        yield wand.build_postings(batch["id"].to_numpy(), batch["text"])
    # Workers are reused, so release the tokenization memory, which the search stage does not need.
    pa.default_memory_pool().release_unused()


def _downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that fits them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _decode_posting_lists(buffer: pa.Buffer, sizes: np.ndarray) -> Ragged:
    offsets = lengths_to_offsets(sizes)
    item_size = buffer.size // offsets[-1] if buffer.size else 1
    return Ragged(np.frombuffer(buffer, f"u{item_size}"), offsets)


def build_index(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_bytes: int = SHARD_BYTES,
) -> TextIndex:
    """Build and materialize a sharded inverted index of all words, lowercasing ASCII letters.

    Rows with a null id are ignored. A null or empty text counts as a document but matches nothing,
    and duplicate rows count as separate documents.
    """

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _invert_batches(batches, shard_bytes):
            yield pack_row(
                ids=shard.ids,
                lengths=pa.array(shard.lengths),
                terms=shard.terms,
                sizes=pa.array(shard.lists.lengths, pa.int32()),
                documents=_downcast_unsigned(shard.lists.values),
                counts=_downcast_unsigned(shard.counts),
            )

    texts = _select_valid_texts(documents, id_column, text_column)
    shards = materialize(
        texts.mapInArrow(pack_shards, _SHARD_SCHEMA), "text-index", compression="zstd"
    )
    doc_count, mean_length = (
        shards.select(explode("lengths")).agg(count("*"), avg("col")).first()
    )
    return TextIndex(shards, doc_count, mean_length or 1.0)


def _build_query_blocks(
    index: TextIndex, queries: DataFrame, block_bytes: int
) -> DataFrame:
    """Build blocks of inverted queries, with each term's corpus-wide inverse document frequency (IDF)."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _invert_batches(batches, block_bytes):
            yield pack_row(
                query_ids=pa.array(block.ids),
                query_terms=block.terms,
                query_sizes=block.lists.lengths.astype(np.int32),
                askers=_downcast_unsigned(block.lists.values),
            )

    partitioned_queries = partition_queries(
        queries, "text", octet_length("text"), block_bytes
    )
    blocks = materialize(
        partitioned_queries.mapInArrow(pack_blocks, _QUERY_SCHEMA), "query-blocks"
    )
    blocks = blocks.withColumn("block", col("query_ids")[0])
    doc_freq = F.sum("sizes")
    term_idf = (
        index.shards.select(inline(arrays_zip("terms", "sizes")))
        .groupBy(col("terms").alias("term"))
        .agg(
            log1p((index.documents - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity")
        )
    )
    # Each term appears once per block here, regardless of how many queries contain it.
    query_terms = blocks.select(
        "block", posexplode("query_terms").alias("place", "term")
    ).join(term_idf, "term")
    block_idf = query_terms.groupBy("block").agg(
        collect_list(struct("place", "rarity")).alias("known")
    )
    block_idf = block_idf.select(
        "block",
        col("known.place").alias("places"),
        col("known.rarity").alias("rarities"),
    )
    return materialize(blocks.join(block_idf, "block").drop("block"), "query-blocks")


def search(
    index: TextIndex,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
    k1: float = 1.2,
    b: float = 0.75,
    block_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents for each query as ``(query_id, rank, <id>, score)``.

    A score is the sum, over the query's distinct terms, of ``ln(1 + (N - n + 0.5) / (n + 0.5))``
    times ``f (k1 + 1) / (f + k1 (1 - b + b length / mean length))``. Ties go to the smaller id.
    Only documents that share a term with the query match, so a null or empty query returns no rows.
    Queries with a null id are ignored, and the rest are deduplicated by id, keeping the minimum text.
    """
    mean_length = index.mean_length

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits_by_block: dict[int, TopKHits] = {}
        for row in iter_packed_rows(batches):
            sizes = row["sizes"].to_numpy()
            query_sizes = np.frombuffer(row["query_sizes"], np.int32)
            posting_lists = _decode_posting_lists(row["documents"], sizes)
            term_freqs = _decode_posting_lists(row["counts"], sizes).values
            doc_lengths = row["lengths"].to_numpy()
            query_ids = row["query_ids"].to_numpy()
            weights = np.zeros(len(query_sizes))
            weights[row["places"].to_numpy()] = row["rarities"].to_numpy() * (k1 + 1)
            wand.search_shard(
                wand.Postings(
                    np.frombuffer(row["ids"], np.int64),
                    doc_lengths,
                    row["terms"],
                    posting_lists,
                    term_freqs,
                ),
                k1 * (1 - b + b * doc_lengths / mean_length),
                wand.QueryBlock(
                    row["query_terms"],
                    weights,
                    _decode_posting_lists(row["askers"], query_sizes),
                ),
                hits_by_block.setdefault(query_ids[0], TopKHits(query_ids, k)),
            )
        yield from (block_hits.to_batch() for block_hits in hits_by_block.values())

    blocks = _build_query_blocks(
        index, _select_valid_texts(queries, id_column, text_column), block_bytes
    )
    hits = merge_hits(
        cross_join_blocks(index.shards, blocks).mapInArrow(search_shards, HITS_SCHEMA),
        k,
    )
    return hits.select(
        "query_id", "rank", col("id").alias(id_column), (-col("cost")).alias("score")
    )
