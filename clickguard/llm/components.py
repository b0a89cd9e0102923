"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.session import reusable


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has a smaller one: (node, component).

    ``edges`` has two columns ``a`` and ``b`` of node numbers; loops and
    repeated edges do no harm.  Nodes that are the smallest of their
    component, isolated ones among them, have no row.  Each round replaces
    edges by ones to smaller neighbours until only stars are left, which
    takes about as many rounds as the logarithm of the longest path.
    """
    stars = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        stars = reusable(_small_star(_large_star(stars)))
        now = stars.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the smallest node next to it."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    others = edges.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.union(lowest).distinct()
