"""Counting how often two items stand in the same group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1000  # items of a group that one task pairs with as many others


def pair_counts(members: DataFrame, group: str, item: str, block: int = BLOCK) -> DataFrame:
    """``item_a, item_b, groups``: for each two different items, ``item_a < item_b``, the number of groups that hold
    both. ``members`` must hold each (group, item) once.

    The items of a group with more than ``block`` of them are dealt to blocks, and each two blocks meet under a key
    of their own, so that no group has to fit in one task. Counts are added up within tasks before they are shuffled.
    """
    rows = members.select(F.col(group).alias("g"), F.col(item).alias("i"))
    large = rows.groupBy("g").agg(F.ceil(F.count("*") / block).alias("blocks")).where("blocks > 1")
    dealt = rows.join(large, "g", "left").select("g", "i", F.coalesce("blocks", F.lit(1)).alias("blocks"))
    own = F.pmod(F.xxhash64("i"), F.col("blocks"))
    each = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = dealt.select("g", F.col("i").alias("item_a"), own.alias("row"), each.alias("column"))
    right = dealt.select("g", F.col("i").alias("item_b"), own.alias("column"), each.alias("row"))
    pairs = left.join(right, ["g", "row", "column"]).where("item_a < item_b")
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("groups"))
