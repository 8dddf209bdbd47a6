"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.llm.staging import staged


def _towards_minimum(edges: DataFrame, name: str) -> DataFrame:
    """For each edge (a, b): b and the smallest neighbour of a, or a itself."""
    least = staged(edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least")), name)
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of each node of ``edges`` (a, b), named by its smallest node.

    Every node's neighbours are tied to the smallest of them, first the larger ones and
    then the smaller ones, until each component is a star; the number of rounds grows with
    the logarithm of its length. Only edges move, and no node's neighbours are gathered.
    Returns node and component, for nodes with a neighbour other than themselves.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = staged(edges, "component-edges"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        larger = _towards_minimum(both, "component-minima").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        larger = staged(larger, "component-edges")
        smaller = _towards_minimum(larger, "component-minima")
        smaller = smaller.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        edges = staged(smaller, "component-edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = now
