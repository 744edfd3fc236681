"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), where root is the smallest node it is joined to.

    Each round hangs larger neighbours, then smaller ones, on the smallest node in reach, so the depth of
    the trees falls by powers and a component may have any size: no task gathers the neighbours of a node.
    Each round is checkpointed.  Loops and repeated edges do no harm; nulls are left out.
    """

    def lowest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))

    def settled(pairs: DataFrame) -> DataFrame:
        return pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()

    def measure(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = settled(edges.select("a", "b")).transform(stored)
    before, now = None, measure(pairs)
    while now != before:
        both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(lowest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = settled(larger)
        low = lowest(larger)
        smaller = larger.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = settled(smaller.unionAll(low.select("a", F.col("low").alias("b")))).transform(stored)
        before, now = now, measure(pairs)
    stars = pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.unionAll(stars.select(F.col("root").alias("node"), "root").distinct())
