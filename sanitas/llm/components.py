"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.llm.storage import stored


def _stars(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Point the neighbours of each node at the least id around it.

    Each pass is a grouped minimum and a join, so a node with very many
    neighbours is pre-aggregated and never gathered in one task.
    """
    both = links if smaller_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    near = both.join(least, "a")
    moved = near.where(F.col("b") > F.col("a") if not smaller_only else F.lit(True)).select(
        F.col("b").alias("a"), F.col("low").alias("b"))
    if smaller_only:
        moved = moved.unionByName(least.select("a", F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label each linked id with the smallest id it can reach.

    `edges` has integer columns a and b. Returns (id, component_id) for ids
    that have a link to another id, except the smallest of each component.
    Alternates large-star and small-star passes until nothing changes; the
    number of passes grows with the logarithm of the component size.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    digest = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(found) == digest or not found[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
        digest = tuple(found)
        links = stored(_stars(_stars(links, smaller_only=False), smaller_only=True))
