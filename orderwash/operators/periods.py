"""Records that are valid for a period, and joins to the one valid on a day."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwash.operators.dedup import keep_first


def valid_periods(versions: DataFrame, key: str, starts: Column, order: Sequence[str]) -> DataFrame:
    """Each version with the first and last day it is valid (``valid_from``, ``valid_to``).

    A version ends the day before the next one of its ``key`` starts; the last has no end.  Of several
    that start on one day, the first by ``order`` counts.  Versions without a key or a start are left out.
    """
    dated = versions.withColumn("valid_from", starts).where(F.col(key).isNotNull() & F.col("valid_from").isNotNull())
    one_a_day = keep_first(dated, [key, "valid_from"], order)
    following = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return one_a_day.withColumn("valid_to", F.date_sub(following, 1))


def join_valid_on(facts: DataFrame, periods: DataFrame, key: str, day: Column) -> DataFrame:
    """All ``facts``, each with the columns of the record that was valid on its ``day``, or nulls.

    ``periods`` comes from ``valid_periods``.  Read from a written table, it lets Spark split a key that holds many facts.
    """
    other = periods.withColumnRenamed(key, "_key")
    on = (F.col(key) == F.col("_key")) & (day >= F.col("valid_from")) & (F.col("valid_to").isNull() | (day <= F.col("valid_to")))
    return facts.join(other, on, "left").drop("_key")
