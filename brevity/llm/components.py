"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brevity.session import stage


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _contract(links: DataFrame, larger: bool) -> DataFrame:
    """Link each node's larger (or smaller) neighbours to the least node around it."""
    around = _both_ways(links)
    if not larger:
        around = around.where("b < a")
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = around.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a != b").distinct()


def _are_stars(links: DataFrame) -> bool:
    """Whether every node has one link to a smaller node and none from others, or only links from others."""
    up, down = F.col("a") > F.col("b"), F.lit(0).alias("down")
    ends = links.select(F.col("a").alias("node"), F.when(up, 1).otherwise(2).alias("up"), down).unionByName(
        links.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    return ends.groupBy("node").agg((F.sum("up") + F.max("down")).alias("links")).where("links > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """The least node each linked node can reach: ``node``, ``component``.

    ``links`` has columns ``a`` and ``b``; nodes without links do not appear. Each round
    keeps connectivity and shortens paths until every node is linked to its least one
    alone, which takes about as many rounds as the logarithm of the longest path.
    """
    links = stage(links.where("a != b").select("a", "b").distinct(), "links")
    while not _are_stars(links):
        links = stage(_contract(_contract(links, True), False), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
