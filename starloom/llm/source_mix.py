"""Mixing the documents of several sources to target weights.

The mix holds ``share`` times the words of the corpus.  The sources divide them by
weight, but none gives more than ``most`` times its own words; what such a source
leaves over goes to the others, again by weight.  A source's rate is its target
divided by its size: each of its documents is taken floor(rate) times, and once more
with the probability that is left.  That draw comes from a hash of the seed, the
document's id and its text, so reruns agree.

Draws are independent, so a source of n documents of like size misses its target by
about 1 / (2 * sqrt(n)) of its size at most, in standard deviations.

A NULL text has no words; a NULL source is a source like any other and comes last.
Repeated rows are drawn alike, rows without an id by their text.  Sources without
words have the target 0, and an empty table gives an empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import stored, word_count

#: Bits of monotonically_increasing_id() that count rows within a partition.
ROW_BITS = 33


def mix_sources(
    docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them."""
    drawn = draw_copies(docs, weights, share, most, seed)
    times = F.when(F.col("copies") > 0, F.sequence(F.lit(1), F.col("copies")))
    return drawn.select("document", F.explode(times)).select("document.*")


def draw_copies(
    docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0, seed: int = 0
) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, source) as ``document``, with how often the mix takes it.

    Further columns: ``size`` in words, ``source_size`` and ``target`` of its source, and ``copies``.
    ``weights`` belong to the sources in code-point order and start again when they run out.
    """
    targets = source_targets(docs.select("source", word_count("text").alias("size")), weights, share, most)
    rows = docs.select(
        F.struct("*").alias("document"),
        F.col("source").alias("of"),
        word_count("text").alias("size"),
        uniform(F.xxhash64(F.lit(seed), "doc_id", "text")).alias("draw"),
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.floor(rate) + F.when(F.col("draw") < rate - F.floor(rate), 1).otherwise(0)
    # The targets are a stored table, so Spark knows its size and broadcasts it only if it is small.
    return rows.join(targets, F.col("of").eqNullSafe(targets["source"])).select(
        "document", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def uniform(hashed: Column) -> Column:
    """A 64-bit hash as a number from 0 up to, not including, 1."""
    return F.shiftrightunsigned(hashed, 11) / F.lit(2.0**53)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """source, source_size and target of every source, from rows of (source, size)."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = stored(_with_weights(totals, weights), "source-weights")
    level = _level(weighted, share, most)
    target = F.least(most * F.col("source_size"), level * F.col("weight"))
    return stored(weighted.select("source", "source_size", target.alias("target")), "source-targets")


def _with_weights(totals: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Each source with its weight, however many sources there are.

    A global sort leaves them in order over many partitions; each partition then
    needs only the number of sources before it.
    """
    placed = stored(
        totals.orderBy(F.asc_nulls_last("source")).withColumn("place", F.monotonically_increasing_id()), "source-order"
    )
    partition = F.shiftright("place", ROW_BITS)
    before, offsets = 0, {}
    for number, n in sorted(placed.groupBy(partition).count().collect()):
        offsets[number] = before
        before += n
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    starts = placed.sparkSession.createDataFrame([*offsets.items()], "partition long, start long")
    row = F.col("start") + F.col("place") - F.shiftleft("partition", ROW_BITS)
    weight = F.get(cycle, (row % len(weights)).cast("int"))
    return placed.withColumn("partition", partition).join(starts, "partition").select("source", "source_size", weight.alias("weight"))


def _level(weighted: DataFrame, share: float, most: float) -> float:
    """Words per unit of weight, for the sources that stay below their limit."""
    limit = most * F.col("source_size")
    level, full = 0.0, -1
    while True:
        is_full = limit <= level * F.col("weight")
        found = weighted.agg(
            F.sum("source_size").alias("words"),
            F.count_if(is_full).alias("full"),
            F.sum(F.when(is_full, limit)).alias("given"),
            F.sum(F.when(~is_full, F.col("weight"))).alias("weight"),
        ).first()
        if not found.weight:
            return math.inf
        if found.full == full:
            return level
        full = found.full
        level = (share * found.words - (found.given or 0.0)) / found.weight
