"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.llm.frames import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node that has a link.

    ``links`` has two long columns, in any order and with repeats.  Each turn
    hangs every node's larger neighbours below its smallest one, then every
    node and its smaller neighbours below the smallest of them.  When nothing changes, each component is a star
    around its smallest node.  The table never gets longer than the links.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = saved(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                stars.select(F.col("v"), F.col("v")).distinct())
        before = now
        both = stars.union(stars.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.when(F.col("v") == F.col("low"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("low").alias("v"))
        stars = saved(small.distinct())
