"""Shared top-k search utilities: query partitioning, per-task top-k hits, and an exact global merge."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    flatten,
    floor,
    posexplode,
    sort_array,
    spark_partition_id,
)

from riskloom.llm.buffers import lengths_to_offsets
from riskloom.sources.storage import materialize

HITS_SCHEMA = "query_id long, hits array<struct<cost: double, id: long>>"

_LISTS_PER_MERGE = 4096


def partition_queries(
    queries: DataFrame, content_column: str, row_size: Column, block_size: int
) -> DataFrame:
    """Deduplicate by ``id``, keeping the minimum content, and repartition to about one block per partition."""
    deduplicated = materialize(
        queries.groupBy("id").agg(F.min(content_column).alias(content_column)),
        "queries",
    )
    total_size = deduplicated.agg(F.sum(row_size)).first()[0] or 0
    return deduplicated.repartition(total_size // block_size + 1)


def cross_join_blocks(index_blocks: DataFrame, query_blocks: DataFrame) -> DataFrame:
    """Cross join index blocks with query blocks. Both inputs must be materialized tables.

    Each row packs thousands of items. A task reads one split of each table directly from
    storage, so neither side is shuffled or broadcast, and neither has a size limit.
    """
    return index_blocks.join(query_blocks.hint("shuffle_replicate_nl"))


class TopKHits:
    """Track the ``k`` lowest-cost hits for each query in a block, breaking ties by smaller id."""

    def __init__(self, query_ids: np.ndarray, k: int):
        self.query_ids = query_ids.copy()
        self.k = k
        self.costs = np.full((len(query_ids), k), np.inf)
        self.ids = np.zeros((len(query_ids), k), np.int64)

    @property
    def limits(self) -> np.ndarray:
        """The per-query cost threshold above which a hit cannot enter the top k."""
        return self.costs[:, -1]

    def offer(
        self, query_indices: np.ndarray, costs: np.ndarray, ids: np.ndarray
    ) -> None:
        affected = np.unique(query_indices)
        query_indices = np.append(np.repeat(affected, self.k), query_indices)
        costs = np.append(self.costs[affected], costs)
        ids = np.append(self.ids[affected], ids)
        order = np.lexsort((ids, costs, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], affected)[:, None] + np.arange(self.k)
        ]
        self.costs[affected], self.ids[affected] = costs[top_indices], ids[top_indices]

    def to_batch(self) -> pa.RecordBatch:
        is_hit = np.isfinite(self.costs)
        hits = pa.StructArray.from_arrays(
            [self.costs[is_hit], self.ids[is_hit]], ["cost", "id"]
        )
        offsets = pa.array(lengths_to_offsets(is_hit.sum(axis=1)), pa.int32())
        return pa.record_batch(
            {
                "query_id": self.query_ids,
                "hits": pa.ListArray.from_arrays(offsets, hits),
            }
        )


def merge_hits(partial_hits: DataFrame, k: int) -> DataFrame:
    """Merge per-task hits into ``(query_id, rank, id, cost)``, in two stages to bound each aggregation."""
    if k < 1:
        raise ValueError("k must be at least 1")
    top_hits = F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")
    bucketed = partial_hits.withColumn(
        "tasks", floor(spark_partition_id() / _LISTS_PER_MERGE)
    )
    merged = (
        bucketed.groupBy("query_id", "tasks")
        .agg(top_hits)
        .groupBy("query_id")
        .agg(top_hits)
    )
    return merged.select("query_id", posexplode("hits")).select(
        "query_id", (col("pos") + 1).alias("rank"), "col.id", "col.cost"
    )
