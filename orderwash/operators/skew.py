"""Skew profiles: how unevenly rows spread over keys or partitions.

These replace reading task metrics from a monitoring page: the profile is
an ordinary aggregation job, so it runs anywhere and its result is data.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _key_text(keys: Sequence[str]):
    if len(keys) == 1:
        return F.col(keys[0]).cast("string")
    return F.to_json(F.struct(*[F.col(k) for k in keys]))


def key_skew_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: distinct key values, median and maximum rows per value, and the hottest value.

    Rows are counted per key with a partial aggregation, then the per-key
    counts are summarised.  The hottest key is the smallest key text among
    those with the maximum count.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).select(
        _key_text(keys).alias("key"), "rows"
    )
    hottest = F.min(F.struct((-F.col("rows")).alias("neg"), F.col("key").isNull().alias("kn"), F.col("key")))
    return counts.agg(
        F.count(F.lit(1)).alias("groups"),
        F.median("rows").cast("double").alias("median_rows"),
        F.max("rows").alias("max_rows"),
        hottest.alias("_hot"),
    ).select(
        "groups",
        "median_rows",
        "max_rows",
        F.when(F.col("groups") > 0, F.col("_hot.key")).alias("max_key"),
    )


def partition_skew_profile(spark: SparkSession, df: DataFrame, keys: Sequence[str], partitions: int) -> DataFrame:
    """Rows per partition if ``df`` were hash-partitioned by ``keys`` into ``partitions``.

    The partition of a row follows from its keys' hash, as in Spark's own shuffle, so no row has to move.

    Empty partitions count as zero rows.  Returns one row with the partition
    count, empty partitions, median and maximum rows, and the hottest
    partition's share of all rows.
    """
    per_part = (
        df.groupBy(F.pmod(F.hash(*keys), F.lit(partitions)).alias("partition"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    every = spark.range(partitions).select(F.col("id").cast("int").alias("partition"))
    filled = every.join(per_part, "partition", "left").select(
        "partition", F.coalesce(F.col("rows"), F.lit(0)).alias("rows")
    )
    return filled.agg(
        F.count(F.lit(1)).alias("partitions"),
        F.count_if(F.col("rows") == 0).alias("empty_partitions"),
        F.median("rows").cast("double").alias("median_rows"),
        F.max("rows").alias("max_rows"),
        (F.max("rows") / F.greatest(F.sum("rows"), F.lit(1))).alias("max_share"),
    )
