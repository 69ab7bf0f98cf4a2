"""Which customers are active, what they buy next, and how long they take to come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwash.session import materialise

# log2 of a sketch's registers: a standard error of 0.8%, also for merged sketches, in 16 KB at most.
SKETCH_SIZE = 14


def daily_customer_sketches(clean: DataFrame) -> DataFrame:
    """One sketch of the buying customers for each day with orders; sketches of any days can be merged."""
    return clean.groupBy(F.to_date("ts").alias("order_date")).agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers"))


def distinct_customers(sketches: DataFrame, first: str, last: str) -> DataFrame:
    """The estimated number of distinct customers from one day to another, both included, without reading orders."""
    days = sketches.where(F.col("order_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).cast("double").alias("customers"))


def active_customers_by_day(sketches: DataFrame, ranges: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Estimated distinct customers in the ranges of days that end with each day, from the days' sketches."""
    ahead = F.explode(F.sequence(F.lit(0), F.lit(max(ranges) - 1)))
    counted = sketches.select("order_date", "customers", ahead.alias("ago")).select(
        F.date_add("order_date", F.col("ago")).alias("order_date"), "ago", "customers")
    within = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < days, F.col("customers")))).cast("double").alias(f"customers_{days}d")
              for days in ranges]
    # Days without orders have no sketch of their own.
    return counted.groupBy("order_date").agg(*within, F.min("ago").alias("ago")).where("ago = 0").drop("ago")


def products_bought_next(orders: DataFrame, customers: DataFrame, days: int = 30) -> DataFrame:
    """For each two products, how many customers buy the second at most ``days`` days after the first.

    Time is cut into bins of ``days`` days.  Of each customer, product and bin only the first and last purchase matter: in one
    bin, the first of one product comes before the last of the other; in neighbouring bins, the last of one
    comes shortly before the first of the other.  So a customer with very many orders has one row per product and bin.
    """
    seconds = days * 86_400
    time = F.unix_seconds("ts")
    ends = orders.groupBy("customer_id", "product_id", F.floor(time / seconds).alias("bin")).agg(F.min(time).alias("first"), F.max(time).alias("last"))
    ends = materialise(ends.join(customers.select("customer_id").distinct(), "customer_id", "left_semi"))
    before = ends.select("customer_id", F.col("product_id").alias("product_a"), F.col("first").alias("first_a"), F.col("last").alias("last_a"),
                         F.col("bin").alias("bin_a"), F.explode(F.array("bin", F.col("bin") + 1)).alias("bin"))
    follows = F.when(F.col("bin") == F.col("bin_a"), F.col("first_a") < F.col("last")).otherwise(F.col("first") - F.col("last_a") <= seconds)
    pairs = before.join(ends.withColumnRenamed("product_id", "product_b"), ["customer_id", "bin"]).where(
        follows & (F.col("product_a") != F.col("product_b")))
    counted = (pairs.select("customer_id", "product_a", "product_b").distinct()
               .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers")))
    buyers = (ends.select("customer_id", F.col("product_id").alias("product_a")).distinct()
              .groupBy("product_a").agg(F.count(F.lit(1)).alias("customers_a")))
    return counted.join(buyers, "product_a").select(
        "product_a", "product_b", "customers", "customers_a", (F.col("customers") / F.col("customers_a")).alias("share"))


def time_to_next_order(orders: DataFrame, latest: DataFrame) -> DataFrame:
    """How many days customers wait before they buy again, per customer country, with the share still waiting after each length.

    Each day on which a customer buys starts a wait.  Those not over yet count among the customers at risk for as long as they
    have lasted (Kaplan-Meier estimate).
    """
    days = orders.groupBy("customer_id", F.to_date("ts").alias("day")).agg(F.lit(1).alias("one")).drop("one")
    days = materialise(days.join(latest.select("customer_id", F.col("country").alias("customer_country")), "customer_id"))
    following = F.lead("day").over(Window.partitionBy("customer_id").orderBy("day"))
    last_day = days.select(F.max("day")).scalar()
    waits = days.select("customer_country", "day", following.alias("next")).groupBy(
        "customer_country", F.date_diff(F.coalesce("next", last_day), "day").alias("days")).agg(
        F.count("next").alias("ended"), F.count(F.lit(1)).alias("all"))
    # From here on there is one row per country and length.
    longest_first = Window.partitionBy("customer_country").orderBy(F.desc("days"))
    at_risk = waits.withColumn("at_risk", F.sum("all").over(longest_first)).where("ended > 0")
    shortest_first = Window.partitionBy("customer_country").orderBy("days")
    still = F.product(1 - F.col("ended") / F.col("at_risk")).over(shortest_first)
    return at_risk.select("customer_country", "days", "at_risk", "ended", still.alias("still_waiting"))
