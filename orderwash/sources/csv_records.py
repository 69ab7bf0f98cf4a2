"""Read large CSV files whose quoted fields hold line breaks with many tasks.

A line break ends a record only if an even number of quotes stands before it.  Each block of a file counts its own
quotes, and the counts of the blocks before it tell whether a block starts inside quotes.  This takes the numbers of the
lines only.  Their text stays where it is read, except in records of several lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwash.operators.joins import PIECE_ROWS
from orderwash.session import materialise


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``, the text of each record of the CSV files below ``path``, without the header lines and empty lines.

    The files are read once at the call, to find the records of several lines.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), F.col("value").alias("text"),
        (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))
    broken = materialise(_broken_lines(lines.drop("text")))
    # Mostly few lines are looked up in all; only if they are many is the text of all lines shuffled to meet them.
    side = F.broadcast(broken) if broken.count() <= PIECE_ROWS else broken
    whole = lines.join(side.select("line"), "line", "left_anti").select(F.col("text").alias("record"))
    joined = lines.join(side.where("not header"), "line").groupBy("file", "record").agg(
        F.array_sort(F.collect_list(F.struct("block", "line", "text"))).alias("parts"))
    records = whole.union(joined.select(F.array_join("parts.text", "\n")))
    return records.select(F.rtrim("record", F.lit("\r")).alias("record")).where(F.trim("record") != "")


def _broken_lines(lines: DataFrame) -> DataFrame:
    """The lines that are no record by themselves: headers, and parts of a ``record``, which is named by its first line."""
    of_block = Window.partitionBy("file", "block").orderBy("line")
    before = F.coalesce(F.sum("quotes").over(of_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) % 2
    header = (F.col("block") == 0) & (F.row_number().over(of_block) == 1)
    lines = lines.select("*", before.alias("inside"), header.alias("header"))

    # For each block: does it start inside quotes, and which line began the record that goes on into it?
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    last = [F.max(F.when(F.col("inside") == side, F.col("line"))).alias(f"last_{side}") for side in (0, 1)]
    blocks = lines.groupBy("file", "block").agg(F.sum("quotes").alias("quotes"), *last)
    blocks = blocks.withColumn("starts_inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
    began = F.when(F.col("starts_inside") == 0, F.col("last_0")).otherwise(F.col("last_1"))
    blocks = blocks.withColumn("began", began).select("file", "block", "starts_inside", F.last("began", True).over(earlier).alias("open_record"))

    first = F.col("inside") == F.col("starts_inside")
    known = lines.join(F.broadcast(blocks), ["file", "block"]).withColumn("first", first)
    broken = known.where(F.col("header") | ~F.col("first") | (F.col("quotes") % 2 == 1))
    record = F.coalesce(F.last(F.when(F.col("first") & ~F.col("header"), F.col("line")), True).over(of_block), "open_record")
    return broken.select("line", "header", record.alias("record"))
