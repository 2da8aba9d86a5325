"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.slabs import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for each node of the links ``a, b`` (longs); the root is the component's least node.

    Links are turned towards ever smaller neighbours (first those to larger nodes, then those to smaller
    ones) until every node hangs on its root. The number of rounds grows with the logarithm of the size,
    and each round aggregates before it joins, so a node with very many links is no obstacle.
    """
    links = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not _settled(links):
        links = _towards_least(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))), F.col("b") > F.col("a"))
        links = stored(_towards_least(links, F.lit(True)), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("root"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether each larger node ``a`` has no link but the one to its root."""
    ends = links.select("a", F.lit(1).alias("below")).unionByName(links.select(F.col("b").alias("a"), F.lit(0).alias("below")))
    held = ends.groupBy("a").agg(F.sum("below").alias("below"), F.count("*").alias("links"))
    return held.where("below > 0 AND links > 1").isEmpty()


def _towards_least(links: DataFrame, moved: F.Column) -> DataFrame:
    """Links of each node ``a`` moved to the least node in its neighbourhood."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = links.join(least, "a")
    out = joined.where(moved).select(F.col("b").alias("a"), F.col("least").alias("b"))
    out = out.unionByName(least.select("a", F.col("least").alias("b")))
    return out.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
