"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnguard.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach.

    Alternates two steps until nothing changes: every node hangs its larger
    neighbours, then its smaller ones, onto the smallest node among its neighbours
    and itself.  The edges turn into stars around each component's smallest node
    in a number of rounds that grows with the logarithm of a component's size.
    Each round is written, so a lost executor costs no more than that round.

    Returns (node, root) for every node but the roots themselves.
    """
    def links(df: DataFrame) -> DataFrame:
        return df.where("a > b").distinct()

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    current = stage(links(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    before, now = None, state(current)
    while now != before:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = links(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        current = stage(links(smaller.unionByName(lowest.select("a", F.col("low").alias("b")))), "links")
        before, now = now, state(current)
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))
