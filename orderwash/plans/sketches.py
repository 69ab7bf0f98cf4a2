"""Approximate per-country statistics for dashboards.

Each uses a mergeable sketch that Spark builds per partition and combines
after the shuffle, so memory per group stays bounded however many orders a
country holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.operators.joins import matched


# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error is about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_country(clean: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact clean orders and estimated distinct customers per order country."""
    return clean.groupBy("country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("distinct_customers"),
    )


def approx_amount_quantiles(clean: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact orders and approximate 50th, 90th and 99th percentile amounts per order country.

    Every returned value is one of the group's amounts.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return clean.groupBy("country").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "country", "orders",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def heavy_hitter_customers(orders: DataFrame, share: float = 0.01, customers: DataFrame | None = None) -> DataFrame:
    """Customers holding at least ``share`` of the orders, with their order counts.

    The counts are added up before the shuffle, so a customer with very many
    orders sends one row per task.  With ``customers``, only orders of those count.
    """
    counted = orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    if customers is not None:
        counted = matched(counted, customers, "customer_id")
    total = counted.select(F.sum("n")).scalar()
    return counted.filter(F.col("n") >= F.lit(share) * total).select(
        "customer_id", F.col("n").cast("double").alias("est_orders"))
