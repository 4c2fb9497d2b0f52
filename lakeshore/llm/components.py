"""Connected components of a link table, by alternating star contraction.

Every round points the neighbours of a node at the smallest node among them,
first for larger neighbours and then for smaller ones, until nothing changes.
The links only ever live in distributed tables; each round is written to
the shared folder, so that a lost executor costs no earlier round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.exchange import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _star(links: DataFrame, larger: bool) -> DataFrame:
    around = _both_ways(links)
    if not larger:
        around = around.filter("b < a")
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    moved = around.join(least, "a")
    if larger:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
    return (moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.select("a", F.col("m").alias("b"))).filter("a <> b").distinct())


def _is_settled(links: DataFrame) -> bool:
    """Whether every node has either one link, to a smaller node, or only links from larger ones."""
    ends = links.select("a", F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        links.select(F.col("b").alias("a"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    return (ends.groupBy("a").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
            .filter("down > 1 or down = 1 and up = 1").isEmpty())


def components(links: DataFrame) -> DataFrame:
    """``node`` and its component's smallest node, for every linked node but the smallest ones.

    ``links`` has the columns a and b, of one type that can be ordered; repeated
    links, links of a node to itself and links with a null are fine.
    """
    now = stored(links.select("a", "b").filter("a <> b"), "components")
    while True:
        for larger in (True, False):
            now = stored(_star(now, larger), "components")
        if _is_settled(now):
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
