"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingfx.session import cut_lineage, self_cleaning


@self_cleaning
def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every id in ``links``; the component is its
    smallest id.

    Alternates two rewirings until the links stop changing: every larger
    neighbour of a node, then every smaller one, is linked to the node's
    smallest neighbour. Each is a grouped minimum and a join, so a node with
    very many links costs partial minima, not one large group."""
    edges = links.select(F.least(a, b).alias("lo"), F.greatest(a, b).alias("hi")).where("lo < hi")
    edges = cut_lineage(edges.distinct())
    before = None
    while True:
        both = edges.select(F.col("lo").alias("u"), F.col("hi").alias("v")).union(
            edges.select(F.col("hi").alias("u"), F.col("lo").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        wide = (both.where("v > u").join(least, "u")
                .select(F.col("m").alias("lo"), F.col("v").alias("hi")).distinct())
        floor = wide.groupBy("hi").agg(F.min("lo").alias("m"))
        near = (wide.join(floor, "hi").select("m", F.explode(F.array("lo", "hi")).alias("hi"))
                .where("m < hi").select(F.col("m").alias("lo"), "hi").distinct())
        edges = cut_lineage(near)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("lo", "hi").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(
        edges.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct())
