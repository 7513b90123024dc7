"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.storage import Scratch


def _nearest(edges: DataFrame) -> DataFrame:
    """For each node of symmetric edges the smallest of itself and its neighbours."""
    return edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and the smallest node it can reach, ``component``, for each node of ``a``-``b`` edges.

    Edges have no direction, may repeat and join unequal nodes of type long. Alternating star
    steps hang the larger, then the smaller neighbours of each node on its smallest one until
    every component is a star; a hub's edges are joined, never gathered. No edges, no rows.
    """
    edges = scratch.keep(edges.selectExpr("greatest(a, b) as a", "least(a, b) as b").distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_nearest(both), "a").where("b > a").selectExpr("b as a", "least as b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").selectExpr("b as a", "least as b").union(least.selectExpr("a", "least as b"))
        edges = scratch.keep(small.distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        before = state
