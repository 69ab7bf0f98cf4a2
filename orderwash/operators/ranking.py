"""Top-k overall and top-n per group, with explicit tie-breaks."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwash.session import materialise


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows by ``order``; plans as a per-partition top-k then a merge."""
    return df.orderBy(*order).limit(k)


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int = 1,
                  rank_col: str | None = None) -> DataFrame:
    """The first ``n`` rows of each group by ``order`` (``row_number``, so no gaps).

    Spark applies the rank limit before the shuffle as well as after it, so a
    group holding most rows still sends at most ``n`` rows per partition.
    """
    rn = "_rank" if rank_col is None else rank_col
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) <= n)
    return ranked.drop("_rank") if rank_col is None else ranked


def values_at_ranks(df: DataFrame, column: str, ranks: Sequence[int]) -> list:
    """The values at the given places (from 1, rising) of the sorted column, exactly.

    Distinct values are counted and range-partitioned.  Each partition then adds up its own
    counts, starting where those before it end, so no task sorts all rows.
    """
    if not ranks:
        return []
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    blocks = materialise(counts.repartitionByRange("value").withColumn("block", F.spark_partition_id()))
    # One row for each partition.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy("block").agg(F.sum("n").alias("size")).select(
        "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("block").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    upto = blocks.withColumn("upto", F.sum("n").over(within)).join(starts, "block").withColumn("upto", F.col("upto") + F.col("start"))
    found = (upto.select("value", "n", "upto", F.explode(F.array(*map(F.lit, ranks))).alias("rank"))
             .where((F.col("rank") <= F.col("upto")) & (F.col("rank") > F.col("upto") - F.col("n"))))
    at = {r["rank"]: r["value"] for r in found.select("rank", "value").collect()}
    return [at[rank] for rank in ranks]
