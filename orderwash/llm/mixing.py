"""Mix sources to target weights without repeating any source too often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwash.llm.frames import saved, word_count

BUCKETS = 256


def cycling_weights(source: str, cycle: int = 3) -> Column:
    """Weights 1, 2, ... ``cycle``, repeating, over the sources in code point order, null last."""
    order = Window.orderBy(F.col(source).asc_nulls_last())
    return ((F.row_number().over(order) - 1) % cycle + 1).cast("double")


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table with one row per source, its ``source_size`` and ``weight``.

    The targets share the sum of all sizes by weight.  A target stops at
    ``max_epochs`` times its source's size, and what it can't take goes to the
    others by weight, until none is above its cap.  In the order of cap per weight the capped sources
    come first.  Were all before a source capped and no other, the level (target
    per weight) would be what is left over the weights that are left; the
    highest of these levels is the one at which all fits.
    """
    capped = sources.withColumn("_cap", F.col("source_size") * F.lit(float(max_epochs)))
    order = Window.orderBy(F.col("_cap") / F.col("weight"), "source")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()

    def rest(total: str, of_earlier: str) -> Column:
        return F.sum(total).over(everything) - F.coalesce(F.sum(of_earlier).over(before), F.lit(0.0))

    # Rounding must not leave less than a source's own weight.
    return (capped.withColumn("_level", rest("source_size", "_cap") / F.greatest(rest("weight", "weight"), "weight"))
            .withColumn("target", F.least(F.col("weight") * F.max("_level").over(everything), F.col("_cap")))
            .drop("_cap", "_level"))


def mix(docs: DataFrame, max_epochs: float = 3.0, seed: int = 7, cut: bool = True,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often the mix takes each document, so that each source meets its target.

    Returns one row per input row: the id, ``size`` (words), ``source_size``,
    ``target`` (of its source), ``copies`` (whole ones) and ``taken`` (words).
    All documents are taken as many whole times as their source's target allows.
    For the rest, documents are taken once more in a seeded random order until
    the target is met.  With ``cut`` the last of them is taken in part; without,
    it is taken whole or not at all, whichever is nearer.  A null source is a
    source of its own.  A null or empty text has no words and is never repeated; it
    is taken as often as its source is as a whole, with no words.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"))
    rows = rows.withColumn("draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id", "size"), 1))
    rows = saved(rows.withColumn("bucket", F.shiftright("draw", 55)))

    buckets = rows.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    sources = buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size"))
    sources = water_fill(sources.withColumn("weight", cycling_weights("source")), max_epochs)
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    goals = (buckets.alias("b").join(sources.alias("s"), F.col("b.source").eqNullSafe(F.col("s.source")))
             .select("b.source", "bucket", "start", "source_size", "target"))

    inside = Window.partitionBy("source", "bucket").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    room = F.round(F.col("target") - F.col("whole") * F.col("source_size")) - F.col("start") - F.col("inside")
    part = F.greatest(F.lit(0), F.least(room.cast("long"), F.col("size")))
    out = (rows.alias("r")
           .join(goals.alias("g"), F.col("r.source").eqNullSafe(F.col("g.source")) & (F.col("r.bucket") == F.col("g.bucket")))
           .withColumn("whole", whole.cast("long")).withColumn("part", part))
    if not cut:
        out = out.withColumn("part", F.when(F.col("part") * 2 > F.col("size"), F.col("size")).otherwise(0))
    again = ((F.col("part") == F.col("size")) & (F.col("size") > 0)).cast("long")
    return out.select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("whole") + again).alias("copies"),
                      (F.col("whole") * F.col("size") + F.col("part")).alias("taken"))
