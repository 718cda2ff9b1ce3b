"""Connected groups of linked items, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labelflow.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Map every item of ``links`` (long columns ``a`` and ``b``) to the smallest item
    it reaches, as ``item`` and ``component``.

    Each pass points items at smaller neighbours until the links form stars around
    the smallest item; the number of passes grows with the logarithm of the longest
    chain.  Passes are joins and minimums over link rows, written to shared storage,
    so no group has to fit in one task and a lost executor costs one pass.  Null ends
    and links of an item to itself are ignored; an empty input gives an empty result.
    """
    now = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    ).distinct()
    before = None
    while True:
        both = now.union(now.select("v", "u")).toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = cut_lineage(small.union(least).distinct(), "stars")
        after = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    members = now.select(F.col("u").alias("item"), F.col("v").alias("component"))
    return members.union(now.select("v", "v").distinct())
