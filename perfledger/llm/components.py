"""Connected components of a graph that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perfledger.llm.texts import WorkTables


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``component``, the smallest node that it is connected to, for the ends of all edges.

    ``edges`` has two long columns ``a`` and ``b``; repeated edges and edges in
    either direction are fine.  Every round links each node's larger, then its
    smaller neighbours to the smallest one, until only stars are left.  Each
    round's edges are written to the shared work folder and replace those before.
    """

    def linked_to_smallest(pairs: DataFrame) -> DataFrame:
        """Each neighbour ``b`` of every ``a`` beside the smallest of them and ``a`` itself."""
        smallest = pairs.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        return pairs.join(smallest, "a")

    def oriented(pairs: DataFrame) -> DataFrame:
        return pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    work, round_ = WorkTables(edges.sparkSession), 0
    now = work.write("edges-0", oriented(edges))
    before, after = None, state(now)
    while before != after:
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = oriented(linked_to_smallest(both).filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(now.groupBy("a").agg(F.min("b").alias("b"))))
        smaller = linked_to_smallest(larger)
        round_ += 1
        now = work.write(f"edges-{round_}", oriented(smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(smaller.select("a", F.col("low").alias("b")))))
        work.drop(f"edges-{round_ - 1}")
        before, after = after, state(now)
    members = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
