"""Mix sources to target weights on a low-discrepancy schedule. Built-in functions only.

Each source's documents are shuffled into one stream of words, which is cut into blocks of equal
size and repeated if the source is short. The mix is a sequence of slots, one block each. Slot ``i``
draws the golden-ratio point ``i / phi mod 1``, the cumulative shares say which source that point
belongs to, and a source's n-th slot takes its n-th block. So every stretch of the mix, however
short, has nearly the target shares.

Texts are read for their sizes only, and no window holds more than about the square root of the rows.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from riskloom.functions.columns import as_column
from riskloom.llm.frames import WORD_PATTERN, lookup_rows_by_key
from riskloom.operators.ranking import summary_window
from riskloom.operators.relational import join_rollup_salted, is_small
from riskloom.sources.storage import materialize

_INVERSE_GOLDEN_RATIO = (math.sqrt(5) - 1) / 2
_POINTS_PER_CELL = 8


@dataclass(frozen=True)
class MixSettings:
    # By source name, or dealt in turn to the sources in code point order with null last.
    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    # The size of the mix as a multiple of the size of the corpus.
    budget: float = 1.5
    # How often a document may be taken. What a source cannot supply is shared among the others.
    max_epochs: int = 2
    block_words: int = 2048
    seed: int = 42

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.budget) < 0
            or min(self.max_epochs, self.block_words) < 1
        ):
            raise ValueError(
                "Give weights and a budget of at least 0, and epochs and blocks of at least 1"
            )


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``source`` is a source's number, and ``start`` a position in its stream."""

    documents: DataFrame
    identity: Column
    id_column: str
    # One row per source: source, name, source_size, target, quota, blocks, first_point.
    sources: DataFrame
    # One row per document: id, identity, source, size, start.
    layout: DataFrame
    # One row per part of a document in a block: slot, position, id, identity, source, start, size,
    # epoch, first_word, words.
    pieces: DataFrame

    def schedule(self) -> DataFrame:
        """What to read, by ``slot`` and ``position``: ``words`` of a document from ``first_word``."""
        return self.pieces.select(
            "slot",
            "position",
            col("id").alias(self.id_column),
            "epoch",
            "first_word",
            "words",
        )

    def usage(self) -> DataFrame:
        """One row per input row: its id, ``size``, ``source_size``, ``target`` and words ``taken``."""
        place = ["source", "start", "size"]
        taken = self.pieces.groupBy(*place).agg(F.sum("words").alias("taken"))
        return _join_sources(
            self.layout.join(taken, place, "left"), self.sources
        ).select(
            col("id").alias(self.id_column),
            "size",
            "source_size",
            "target",
            coalesce("taken", lit(0)).alias("taken"),
            col("name").alias("source"),
        )

    def rows(self) -> DataFrame:
        """The input rows, whole and unchanged, once for each epoch that takes half of them or more."""
        readings = self.pieces.groupBy("identity", "start", "size", "epoch").agg(
            F.sum("words").alias("words")
        )
        copies = (
            readings.filter("2 * words >= size")
            .groupBy("identity")
            .agg(F.count("*").alias("copies"))
        )
        chosen = lookup_rows_by_key(
            self.documents, self.identity, copies.withColumnRenamed("identity", "key")
        )
        return chosen.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _join_sources(
    rows: DataFrame, sources: DataFrame, key: str = "source"
) -> DataFrame:
    sources = sources.drop(*set(rows.columns) - {key})
    if is_small(sources):
        return rows.join(broadcast(sources), key)
    return join_rollup_salted(rows, key, sources, ["identity"])


def _with_prefix_sum(
    rows: DataFrame, order: Sequence[str], amount: Column, name: str
) -> DataFrame:
    """Add the sum of ``amount`` over the source's earlier rows, by ``bucket`` and then ``order``."""

    def total_before(value: Column, window: Window) -> Column:
        return (
            F.sum(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - value
        )

    totals = rows.groupBy("source", "bucket").agg(F.sum(amount).alias("total"))
    across = total_before(col("total"), Window.partitionBy("source").orderBy("bucket"))
    joined = rows.join(
        totals.select("source", "bucket", across.alias("across")), ["source", "bucket"]
    )
    within = total_before(
        amount, Window.partitionBy("source", "bucket").orderBy(*order)
    )
    return joined.withColumn(name, col("across") + within).drop("across", "bucket")


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return get(
            lit([float(weight) for weight in weights]), col("source") % len(weights)
        )
    choices = (
        when(col("name").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return coalesce(*choices, lit(0.0))


def _allocate_source_targets(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Share the budget by weight, capping each source and resharing the excess (water filling).

    Sources fill up in the order of cap per weight. Supposing that any prefix of that order is full
    gives a level per weight for the others; the true level is the highest of those.
    """
    everything = summary_window()
    sources = (
        sizes.groupBy("named")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .withColumn("name", col("named.name"))
        .withColumn(
            "source", row_number().over(everything.orderBy(asc_nulls_last("name"))) - 1
        )
        .withColumn("weight", _source_weight(settings.weights))
    )
    cap = when(
        col("weight") > 0, col("source_size") * float(settings.max_epochs)
    ).otherwise(0.0)
    filling = everything.orderBy(try_divide(cap, "weight"), "source")
    full = F.sum(cap).over(filling) - cap
    open_weight = F.sum("weight").over(
        filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    budget = settings.budget * F.sum("source_size").over(everything)
    level = coalesce(F.max("level").over(everything), lit(0.0))
    return (
        sources.withColumn("level", try_divide(budget - full, open_weight))
        .withColumn("target", least(cap, level * col("weight")))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", ceil(col("quota") / settings.block_words))
        .withColumn(
            "first_point",
            F.sum("blocks").over(everything.orderBy("source")) - col("blocks"),
        )
        .drop("level")
    )


def golden_stride(slots: int) -> int:
    """The step near ``slots / phi`` that visits every point of ``0 .. slots - 1`` most evenly.

    Rounding the golden-ratio points to this lattice gives each source exactly its number of slots.
    The discrepancy is bounded by the sum of the continued fraction of ``step / slots``.
    """

    def roughness(step: int) -> float:
        total, larger = 0, slots
        while step:
            total, larger, step = total + larger // step, step, larger % step
        return total if larger == 1 else math.inf

    ideal = round(slots * _INVERSE_GOLDEN_RATIO)
    nearby = range(max(1, ideal - 64), ideal + 65)
    return min(nearby, key=lambda step: (roughness(step), abs(step - ideal)))


def _assign_slots(sources: DataFrame, count: int) -> DataFrame:
    """``(slot, source, block)``: which block of which source each slot of the mix holds."""
    point = col("id").cast("decimal(19, 0)") * golden_stride(count) % max(count, 1)
    points = sources.sparkSession.range(count).select(
        col("id").alias("slot"), point.cast("long").alias("point")
    )
    first = col("first_point")
    last = col("first_point") + col("blocks") - 1
    # Cells turn the search for a point's interval into an equi-join with evenly filled keys.
    cells = explode(
        sequence(floor(first / _POINTS_PER_CELL), floor(last / _POINTS_PER_CELL))
    )
    intervals = sources.filter("blocks > 0").select(
        "source", "first_point", "blocks", cells.alias("cell")
    )
    drawn = (
        points.withColumn("cell", floor(col("point") / _POINTS_PER_CELL))
        .join(intervals.hint("shuffle_merge"), "cell")
        .filter(col("point").between(first, last))
        .select(
            "slot",
            "source",
            floor(col("slot") / (math.isqrt(count) + 1)).alias("bucket"),
        )
    )
    return _with_prefix_sum(drawn, ["slot"], lit(1), "block")


def _split_into_blocks(
    layout: DataFrame, sources: DataFrame, settings: MixSettings
) -> DataFrame:
    """Cut each source's repeated stream into blocks; the block that reaches the quota is the last."""
    width = settings.block_words
    begin = col("epoch") * col("source_size") + col("start")
    end = least(begin + col("size"), col("quota"))
    block_begin = col("block") * width
    piece_begin = greatest(begin, block_begin)
    return (
        _join_sources(layout, sources)
        .withColumn("epoch", explode(sequence(lit(0), lit(settings.max_epochs - 1))))
        .filter(begin < end)
        .withColumn(
            "block", explode(sequence(floor(begin / width), floor((end - 1) / width)))
        )
        .select(
            *layout.columns,
            "epoch",
            "block",
            (piece_begin - block_begin).alias("position"),
            (piece_begin - begin).alias("first_word"),
            (least(end, block_begin + width) - piece_begin).alias("words"),
        )
    )


def plan_mix(
    documents: DataFrame,
    settings: MixSettings = MixSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> MixPlan:
    """Plan a mix in which each source supplies its target, to the word. Reruns agree.

    A document's size is its number of words. Null and blank texts have size 0 and are never taken.
    Null is a source of its own, a null id is like any other, and repeated rows each count. A source
    that ``weights`` does not name gives nothing, and an empty table gives an empty mix.
    """
    number = as_column(id_column).cast("long")
    text = as_column(text_column)
    name = as_column(source_column).cast("string")
    identity = struct(
        xxhash64(lit(settings.seed), number, text).alias("draw"),
        number.alias("id"),
        name.alias("name"),
    ).alias("identity")
    size = coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")
    sizes = materialize(
        documents.select(number.alias("id"), identity, size.alias("size")), "mix-sizes"
    )
    # As a struct, a null name joins like any other.
    sizes = sizes.withColumn("named", struct("identity.name"))

    sources = materialize(_allocate_source_targets(sizes, settings), "mix-sources")
    rows, slots = (
        total or 0 for total in sources.agg(F.sum("documents"), F.sum("blocks")).first()
    )
    shuffled = _join_sources(sizes, sources, "named").select(
        "id",
        "identity",
        "source",
        "size",
        pmod("identity.draw", math.isqrt(rows) + 1).alias("bucket"),
    )
    layout = materialize(
        _with_prefix_sum(shuffled, ["identity"], col("size"), "start"), "mix-layout"
    )
    pieces = _split_into_blocks(layout, sources, settings).join(
        _assign_slots(sources, slots), ["source", "block"]
    )
    return MixPlan(documents, identity, id_column, sources, layout, pieces)
