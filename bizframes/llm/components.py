"""Connected components of an undirected link table, by alternating star contractions.

Each pass links every node to the smallest node in its neighbourhood, first among larger neighbours
and then among smaller ones, until every component is one star around its smallest node. The number
of passes grows with the logarithm of a component's length, each pass is joins and aggregates, and
the links between passes are written to the shared folder, so no component is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizframes.session import stage


class Forest:
    """Components of the few nodes that one task holds."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def root(self, x: int) -> int:
        while self.up[x] != x:
            self.up[x] = x = self.up[self.up[x]]
        return x

    def link(self, x: int, y: int) -> bool:
        """Join two components; false when they are one already."""
        x, y = self.root(x), self.root(y)
        self.up[max(x, y)] = min(x, y)
        return x != y


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of a link.

    Null ends and links of a node to itself are ignored. Nodes without a link have no row.
    """
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"), F.col(a).isNotNull().alias("x"),
                         F.col(b).isNotNull().alias("y")).where("x and y and a > b").select("a", "b").distinct()
    state, seen = stage(pairs, "links"), None
    while True:
        mark = state.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        state = stage(_smaller_to_smallest(_larger_to_smallest(state)).distinct(), "links")
    roots = state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
