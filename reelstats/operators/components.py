"""Connected components by alternating large-star and small-star steps.

Every step hangs each node's neighbours under the smallest node it knows, so
labels travel over many links at once and the number of rounds grows with the
logarithm of the graph's size, not with its longest chain. Both steps are
grouped minima and equi-joins; each round is written to the shared checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.filter(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """``edges`` run from the larger node ``a`` to the smaller node ``b``."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = (edges.join(smallest, "a").filter(F.col("b") != F.col("m"))
             .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return moved.unionByName(smallest.select("a", F.col("m").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b``).

    The component is its smallest node. Links of a node with itself and links
    with a null end say nothing and are ignored, so a node that has no others
    is not returned.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())

    stars = cut_lineage(edges.filter(F.col("a") != F.col("b"))
                        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = state(stars)
    while before[0]:
        stars = cut_lineage(_small_star(_large_star(stars)))
        now = state(stars)
        if now == before:
            break
        before = now
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
