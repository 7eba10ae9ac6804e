"""Connected components of a link table, computed as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.staging import written


def _closer(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest of them.

    With ``larger_only`` the neighbours above the node move (all neighbours
    count for the smallest); otherwise those below it, and the node itself.
    """
    if larger_only:
        near = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = links
    # written, so that the join below shuffles both sides and can split a hub
    least = written(near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), "component-least")
    moved = near.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
            least.select("a", F.col("m").alias("b"))
        )
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots themselves.

    ``links`` holds the columns ``a`` and ``b``. The root is the smallest node
    that can be reached. Two steps alternate until nothing changes: large
    neighbours move to the smallest neighbour, then small ones do. The number
    of repetitions grows with the logarithm of the longest chain; each one is
    written to the shared folder, so lineage stays short. Links with a NULL
    end and links of a node to itself say nothing.
    """
    links = written(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component-links",
    )
    seen = None
    while True:
        links = written(_closer(_closer(links, True), False), "component-links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now
