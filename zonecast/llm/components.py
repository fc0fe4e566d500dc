"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.columns import pinned


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, from edges ``a``-``b``.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours too. The number
    of rounds grows with the logarithm of the longest path. Minima are combined
    before they are shuffled, so a node with very many neighbours costs no more
    than others. Nodes without an edge to another node are not returned.
    """
    linked = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    linked = pinned(linked.distinct())
    state = None
    while True:
        both = linked.union(linked.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        linked = pinned(small.union(smallest.select("u", F.col("m").alias("v"))).distinct())
        now = linked.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    return linked.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        linked.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
