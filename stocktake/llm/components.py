"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.store import Workspace


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Re-links every node's larger (or smaller) neighbours to the smallest one around."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    around = both if large else both.filter("b < a")
    least = around.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    if large:
        moved = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        moved = (around.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b"))))
    return moved.filter("a <> b").distinct()


def components(links: DataFrame, work: Workspace) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (a, b), named by its smallest node.

    Alternates two kinds of star contraction until nothing moves, which takes
    a number of passes that grows with the logarithm of the longest chain. The result lies in ``work``.
    """
    links = work.save(links.select("a", "b").filter("a <> b").distinct())
    before = None
    while True:
        state = tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
        links = work.save(_stars(_stars(links, large=True), large=False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
