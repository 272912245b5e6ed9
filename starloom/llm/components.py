"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node's larger neighbours
    are tied to its smallest one, then every node and its smaller neighbours
    are.  Paths shorten by half each time, so the number of rounds grows with
    the logarithm of the longest path.  Only minima per node are gathered,
    never a node's list of neighbours.
    """
    a, b = F.col("a"), F.col("b")
    current = stored(
        links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links"
    )
    state = _digest(current)
    while True:
        both = current.union(current.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), a).alias("m"))
        tied = both.where(b > a).join(lowest, "a").select(b.alias("a"), F.col("m").alias("b")).distinct()
        lowest = tied.groupBy("a").agg(F.min("b").alias("m"))
        smaller = tied.join(lowest, "a").where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        current = stored(smaller.union(lowest.select("a", "m")).distinct(), "links")
        previous, state = state, _digest(current)
        if state == previous:
            break
    # Now every node but the smallest of a component has one link, which leads to that smallest node.
    roots = current.select(b.alias("node"), b.alias("component")).distinct()
    return current.select(a.alias("node"), b.alias("component")).union(roots)


def _digest(links: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())
