"""Connected components of links between integer ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its group's smallest id, for every node that isn't the smallest.

    ``links`` has two id columns of any names; direction, repeats, nulls and
    links of a node to itself don't matter.  Every round points each node's
    larger, then its smaller neighbours at the smallest neighbour, until
    nothing changes.  Distances shrink by about half a round, so long chains
    take few rounds, and a node with very many links is reduced by partial
    minima before the shuffle.
    """
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns)
    edges = cut_lineage(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
                        .where((a != b) & a.isNotNull() & b.isNotNull()).distinct())
    before = _digest(edges)
    while before[0]:
        edges = cut_lineage(_small_star(_large_star(edges)))
        now = _digest(edges)
        if now == before:
            break
        before = now
    return edges.withColumnRenamed("to", "component")


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("to", "node"))
    least = both.groupBy("node").agg(F.min("to").alias("least"))
    return (both.where("to > node").join(least, "node")
            .select(F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    moved = (edges.join(least, "node").where("to != least")
             .select(F.col("to").alias("node"), F.col("least").alias("to")))
    return moved.union(least).distinct()
