"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewatch.session import materialize


def _stars(edges: DataFrame) -> DataFrame:
    """One step: every node's larger neighbours, then its smaller ones and
    itself, are tied to the smallest node of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low"))
    large = (both.where("b > a").join(low, "a")
             .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
             .where("a != b").distinct())
    low = large.groupBy("a").agg(F.min("b").alias("low"))
    small = large.join(low, "a")
    return (small.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(low.select("a", F.col("low").alias("b")))
            .where("a != b").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``a`` and ``b``,
    of any type with an order); the component is its smallest node.

    Alternates the large-star and small-star steps until nothing changes,
    which takes a number of rounds that grows with the logarithm of the
    graph.  Each round is written to the shared checkpoint folder, so a lost
    executor repeats one round at most.  Loops and null ends are ignored.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a != b").distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            break
        state = now
        edges = materialize(_stars(edges))
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def forest_roots(parents: DataFrame) -> DataFrame:
    """(node, root) for every row of ``parents`` (``node``, ``parent``), in
    which each node has one parent and nothing is its own ancestor.

    Each round doubles how far a node looks up, so the longest path takes a
    logarithm of its length, and each round is written as a table.
    """
    rows = materialize(parents.select("node", F.col("parent").alias("root"), F.lit(True).alias("moved")))
    while not rows.where("moved").isEmpty():
        above = rows.select(F.col("node").alias("root"), F.col("root").alias("higher"))
        # Nodes that have found their root look no further.
        looked = rows.where("moved").select("node", "root").join(above, "root", "left").select(
            "node", F.coalesce("higher", "root").alias("root"), F.col("higher").isNotNull().alias("moved"))
        rows = materialize(looked.unionByName(rows.where("not moved")))
    return rows.select("node", "root")
