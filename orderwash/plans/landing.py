"""The landing job: landed CSV order text to clean orders.

The typed scan keeps malformed lines (their bad numbers are simply null),
then the four cleaning rules run with one change: among copies of an order
id the survivor is the one from the smallest file name, then line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.functions.columns import strict_timestamp, usable_amount
from orderwash.operators.dedup import keep_first
from orderwash.operators.joins import with_strategy
from orderwash.plans.cleaning import CLEAN_COLUMNS
from orderwash.sources.csv_lines import typed_scan

LANDING_SURVIVOR_ORDER = ["file_name", "line_no"]


def clean_landed_orders(lines: DataFrame, latest: DataFrame, strategy: str = "auto") -> DataFrame:
    """Clean orders from landed CSV lines, in the clean-orders form."""
    scanned = typed_scan(lines)
    deduped = keep_first(scanned, ["order_id"], LANDING_SURVIVOR_ORDER)
    valid = (
        deduped.filter(usable_amount("amount"))
        .withColumn("ts", strict_timestamp("ts"))
        .filter(F.col("ts").isNotNull())
        .select(*CLEAN_COLUMNS)
    )
    return valid.join(with_strategy(latest.select("customer_id"), strategy), "customer_id", "left_semi")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table, replacing earlier output, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def land_orders(spark: SparkSession, lines: DataFrame, latest: DataFrame, path: str) -> DataFrame:
    """Clean landed orders and write them as a table at ``path``."""
    return write_table(clean_landed_orders(lines, latest), path)
