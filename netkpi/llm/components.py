"""Connected components of a graph that is spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkpi.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """For links (a, b) of long ids, each node with the smallest node of its component: node, component.

    Every round hangs each node's greater neighbours on its smallest one, then each node and its smaller
    neighbours on the smallest of these, so that components shrink to stars in a few rounds, whatever their
    shape. Rounds are written to the checkpoint folder.
    """
    edges = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    before = None
    while (now := _digest(edges)) != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
        least = _least(down)
        small = least.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges, before = stored(small.filter("a <> b").distinct(), "links"), now
    pairs = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return pairs.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _least(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest of its first node and all that node's neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a")


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a") % 1000003)).first())
