"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _all_stars(pairs: DataFrame) -> bool:
    """Whether every larger node is linked to one smaller node only, which itself has none smaller."""
    ends = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(0).alias("larger")),
                                          F.struct(F.col("b").alias("node"), F.lit(1).alias("larger")))).alias("e"))
    roles = ends.groupBy("e.node").agg(F.sum("e.larger").alias("larger"), F.count("*").alias("links"))
    return roles.where("larger > 0 AND links > 1").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node it reaches, from links (a, b) between different nodes.

    Every round sends a node's larger neighbours to its smallest one and then the node itself
    there, until all links lead straight to the component's smallest node.  Chains halve each time,
    and a node with many links is only ever aggregated or joined, never gathered.
    """
    pairs = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct().checkpoint()
    while not _all_stars(pairs):
        for larger in (True, False):
            # Towards smaller nodes only, or in both directions.
            ways = pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))
            if larger:
                ways = ways.union(pairs.select(F.col("a").alias("u"), F.col("b").alias("v")))
            least = ways.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
            moved = ways.join(least, "u")
            moved = moved.where(F.col("v") > F.col("u") if larger else F.col("v") != F.col("m")).select("m", "v")
            if not larger:
                moved = moved.union(least.select("m", "u"))
            pairs = moved.where("m != v").select(F.col("m").alias("a"), F.col("v").alias("b"))
        pairs = pairs.distinct().checkpoint()
    return pairs.select(F.col("b").alias("node"), F.col("a").alias("component")).union(pairs.select("a", "a").distinct())
