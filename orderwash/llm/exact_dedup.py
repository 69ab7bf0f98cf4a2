"""Find equal texts by sorting all texts and comparing neighbours in full."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwash.llm.frames import saved

#: A text held by more than this share of all rows, and by more rows than HOT_ROWS, is sorted in PIECES.
HOT_SHARE, HOT_ROWS, PIECES = 0.001, 1000, 64


def exact_copies(docs: DataFrame, normalise: Callable[[Column], Column] = lambda text: text, keep: str = "smallest",
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of equal texts that each row is in, and which of them stays.

    Sampled splitters range-partition the rows by the first characters and the
    digest of their normalised text.  Sorting then puts equal texts side by side,
    and a row joins the group of the row before it if the whole texts are equal.
    Copies of a very common text are first dealt into pieces; the first of each
    piece are compared again, so that no task gets all copies.

    Returns one row per input row: the id, ``keep_id`` (the ``keep``, smallest or
    largest, id of the group), ``group_size``, ``kept`` and ``text_sha256``.  Null counts
    as the empty text.  Rows that repeat the id that stays all stay; in a group
    without any id all rows stay.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    text = normalise(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), F.sha2(text, 256).alias("digest"))

    most = max(HOT_ROWS, int(docs.count() * HOT_SHARE))
    # At most 1 / HOT_SHARE texts can be this common, so the table is small at any size of input.
    hot = rows.groupBy("digest").count().where(F.col("count") > most).select("digest", F.lit(True).alias("hot"))
    rows = (rows.join(F.broadcast(hot), "digest", "left")
            .withColumn("piece", F.when(F.col("hot"), F.pmod(F.xxhash64("id"), F.lit(PIECES)) + 1).otherwise(0)))

    key = ["head", "digest", "piece"]
    ordered = Window.partitionBy(*key).orderBy("text")
    run = Window.partitionBy(*key, "run")
    rows = (rows.withColumn("head", F.substring("text", 1, 16)).repartitionByRange(*key)
            .withColumn("new", F.coalesce(F.lag("text").over(ordered) != F.col("text"), F.lit(True)))
            .withColumn("run", F.sum(F.col("new").cast("int")).over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("first", F.when(F.col("new") & (F.col("piece") > 0), F.col("text"))))
    rows = saved(rows.select("id", "digest", "piece", "run", "first",
                             best("id").over(run).alias("keep"), F.count("*").over(run).alias("n")))

    same = Window.partitionBy("digest", "first")
    pieces = (rows.where(F.col("first").isNotNull())
              .select("digest", "piece", "run", best("keep").over(same).alias("all_keep"), F.sum("n").over(same).alias("all_n")))
    keep_id, size = F.coalesce("all_keep", "keep"), F.coalesce("all_n", "n")
    return (rows.join(pieces, ["digest", "piece", "run"], "left")
            .select(F.col("id").alias(id_col), keep_id.alias("keep_id"), size.alias("group_size"),
                    F.col("id").eqNullSafe(keep_id).alias("kept"), F.col("digest").alias("text_sha256")))
