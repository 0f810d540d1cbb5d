"""Graphs given as tables of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callboard.sources.sinks import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    low = _smallest_neighbour(both).select("a", F.least("a", "low").alias("low"))
    return both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = _smallest_neighbour(links)
    moved = links.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two columns of one orderable type, in any direction; repeated links, loops
    and nulls are allowed. Returns ``node``, ``component``, one row per node that has a link to
    another node. Large-star and small-star steps alternate until the links no longer change, a
    number of rounds that grows with the logarithm of the graph's size. Every round is one
    stored table; no node's neighbours are ever gathered in one row.
    """
    a, b = links.columns
    links = links.toDF("a", "b").where("a <> b")
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        before = state
        links = stored(_small_star(_large_star(links)), "links")


def weighted_ranks(links: DataFrame, damping: float = 0.85, precision: float = 1e-5, steps: int = 4) -> DataFrame:
    """Rank the nodes of a weighted graph by the links that lead to them, those of highly ranked nodes counting more.

    ``links`` has ``a``, ``b`` and ``weight``, one row per pair. Returns ``node`` and ``rank``; the ranks add up
    to 1. A node hands on ``damping`` of its rank, in proportion to its links' weights; a node without links
    from it, to all nodes alike. Steps are repeated until no rank can be off by more than ``precision`` of itself;
    every ``steps`` of them are one stored table.
    """
    total = links.groupBy("a").agg(F.sum("weight").alias("total"))
    shares = stored(links.join(total, "a").select("a", "b", (F.col("weight") / F.col("total")).alias("share")), "shares")
    nodes = stored(shares.select(F.col("a").alias("node")).union(shares.select("b")).distinct(), "nodes")
    n = nodes.count()
    # What nodes without links hand on reaches all nodes alike, so it only scales the ranks.
    ranks = nodes.withColumn("rank", F.lit(1.0))
    while n:
        for _ in range(steps):
            before = ranks
            given = ranks.join(shares, ranks["node"] == shares["a"]).groupBy(F.col("b").alias("to")).agg(
                F.sum(F.col("rank") * F.col("share")).alias("got"))
            ranks = nodes.join(given, nodes["node"] == given["to"], "left").select(
                "node", (1 + damping * F.coalesce("got", F.lit(0.0))).alias("rank"))
        ranks = stored(ranks.join(before.withColumnRenamed("rank", "before"), "node"), "ranks")
        change, total = ranks.agg(F.sum(F.abs(F.col("rank") - F.col("before"))), F.sum("rank")).first()
        ranks = ranks.drop("before")
        # All ranks together are at most this far from their limits, of which none is below 1.
        if change * damping / (1 - damping) <= precision / 2:
            return ranks.withColumn("rank", F.col("rank") / total)
    return ranks
