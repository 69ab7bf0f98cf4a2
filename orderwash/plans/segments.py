"""Customer segments and market baskets over the valid orders of known customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.functions.columns import money_sum
from orderwash.operators.joins import matched
from orderwash.operators.ranking import values_at_ranks
from orderwash.session import materialise


def customer_rfm_scores(orders: DataFrame, customers: DataFrame, grades: int = 5) -> DataFrame:
    """Every buying customer's recency, frequency and revenue, each scored from 1 to ``grades`` (best).

    A score is 1 plus the share of customers that are strictly worse, in whole
    steps of 1 / ``grades``, so equal values get equal scores.  Only the values at
    the borders between scores are looked up; customers are never ranked in one task.
    """
    buyers = materialise(matched(orders.groupBy("customer_id").agg(
        F.to_date(F.max("ts")).alias("last_day"), F.count(F.lit(1)).alias("orders"), money_sum("amount").alias("revenue")), customers, "customer_id"))
    n, today = buyers.agg(F.count(F.lit(1)), F.max("last_day")).first()
    # A customer has the share k / grades below it just if the value at this rank is less than its own.
    ranks = [-(-k * n // grades) for k in range(1, grades)] if n else []

    def score(column: str):
        out = F.lit(1)
        for border in values_at_ranks(buyers, column, ranks):
            out = out + (F.col(column) > F.lit(border)).cast("int")
        return out

    return buyers.select(
        "customer_id", F.date_diff(F.lit(today).cast("date"), "last_day").alias("days_since_last"), "orders", "revenue",
        score("last_day").alias("recency_score"), score("orders").alias("frequency_score"), score("revenue").alias("revenue_score"))


# First products of one basket that one row makes pairs for.
FIRST_PRODUCTS = 64


def _pairs(baskets: DataFrame) -> DataFrame:
    """``product_a`` and ``product_b`` for each two products of a basket.

    A large basket is dealt to several tasks, each with some of the first products, as its pairs grow with the square of its size.
    """
    large = F.size("products") > FIRST_PRODUCTS
    tasks = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = (baskets.where(large).withColumn("begin", F.explode(F.sequence(F.lit(0), F.size("products") - 1, F.lit(FIRST_PRODUCTS))))
             .select(F.slice("products", F.col("begin") + 1, F.size("products")).alias("products"), F.lit(FIRST_PRODUCTS).alias("firsts"),
                     "customer_id", "day", "begin").repartition(tasks, "customer_id", "day", "begin"))
    parts = baskets.where(~large).select("products", F.size("products").alias("firsts")).unionByName(dealt.select("products", "firsts"))
    pairs = F.transform(F.slice("products", F.lit(1), F.col("firsts")), lambda a, i: F.struct(
        a.alias("product_a"), F.slice("products", i + 2, F.size("products")).alias("rest")))
    return parts.select(F.explode(pairs).alias("p")).select("p.product_a", F.explode("p.rest").alias("product_b"))


def products_bought_together(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Pairs of products that a customer bought on one day, and how much more often than chance (``lift``).

    A basket is the set of products of one customer and day.  It has at most as many
    products as there are, however many orders the customer places, and pairs are counted
    before they are shuffled.
    """
    baskets = orders.groupBy("customer_id", F.to_date("ts").alias("day")).agg(F.array_sort(F.collect_set("product_id")).alias("products"))
    baskets = materialise(matched(baskets, customers, "customer_id"))
    total = baskets.count()
    sold = materialise(baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n")))
    pairs = _pairs(baskets).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    return (pairs.join(sold.select(F.col("product").alias("product_a"), F.col("n").alias("baskets_a")), "product_a")
            .join(sold.select(F.col("product").alias("product_b"), F.col("n").alias("baskets_b")), "product_b")
            .select("product_a", "product_b", "baskets", "baskets_a", "baskets_b",
                    (F.col("baskets").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift")))
