"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of (a, b) links with the smallest node of its component: node, component.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are linked to the smallest node it knows.  The links
    never grow in number, and minima are taken before rows are shuffled, so a
    node with very many links is no hot spot.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct()
    seen = None
    while True:
        edges = stored(edges, "components")
        now = edges.agg(F.count("*"), F.sum(F.hash("node", "component").cast("long"))).first()
        if now == seen:
            return edges
        seen = now
        edges = _small_star(stored(_large_star(edges), "components"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("node").alias("u"), F.col("component").alias("v")).unionAll(
        edges.select(F.col("component").alias("u"), F.col("node").alias("v"))
    )
    least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("component"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("node"), "component").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    moved = edges.join(least, "node").where("component <> least").select(F.col("component").alias("node"), F.col("least").alias("component"))
    return moved.unionAll(least.select("node", F.col("least").alias("component"))).distinct()
