"""Business reports over clean orders.

Every report takes the clean orders (and the current customers or the
products where it needs them) and is lazy.  Money is summed exactly at two
decimals as ``decimal(18,2)``; countries and categories are grouped as exact
strings with null as one group.  Orderings carry explicit tie-breaks so the
result is the same on every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from orderwash.functions.columns import half_up_mean, money, money_sum, strict_date
from orderwash.operators.joins import enrich
from orderwash.operators.ranking import top_k, top_per_group
from orderwash.operators.sql import run_sql
from orderwash.session import materialise


REVENUE_BY_COUNTRY_SCHEMA = StructType([
    StructField("country", StringType()),
    StructField("revenue", DecimalType(18, 2)),
    StructField("orders", LongType()),
])


def revenue_by_country(clean: DataFrame) -> DataFrame:
    """Revenue and order count per order country, highest revenue first."""
    return (
        clean.groupBy("country")
        .agg(money_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))
        .orderBy(F.desc("revenue"), F.asc_nulls_last("country"))
    )


# The revenue-by-country question as SQL text over a view of clean orders.
REVENUE_BY_COUNTRY_SPARK_SQL = """
SELECT country,
       CAST(ROUND(SUM(CAST(amount AS DECIMAL(18,2))), 2) AS DOUBLE) AS revenue,
       COUNT(*) AS orders
FROM {view}
GROUP BY country
ORDER BY revenue DESC, country ASC NULLS LAST
"""


def revenue_by_country_sql(spark: SparkSession, clean: DataFrame, view: str = "clean_orders") -> DataFrame:
    """The same report answered by SQL text; revenue is returned as a double."""
    return run_sql(spark, REVENUE_BY_COUNTRY_SPARK_SQL.format(view=view), **{view: clean})


def api_sql_parity(api: DataFrame, sql: DataFrame) -> DataFrame:
    """Rows that occur more often in one form than the other, with the surplus side."""
    sql_dec = sql.select("country", F.col("revenue").cast("decimal(18,2)").alias("revenue"), "orders")
    api_dec = api.select("country", "revenue", "orders")
    return (
        api_dec.exceptAll(sql_dec).select(F.lit("api_only").alias("side"), "*")
        .unionByName(sql_dec.exceptAll(api_dec).select(F.lit("sql_only").alias("side"), "*"))
    )


def top_customers(clean: DataFrame, latest: DataFrame, k: int = 10, strategy: str = "auto") -> DataFrame:
    """The ``k`` customers with the highest revenue, with their current name.

    Revenue is aggregated per customer id before the names are joined, so
    the join sees one row per customer instead of one per order.
    """
    per_customer = clean.groupBy("customer_id").agg(money_sum("amount").alias("revenue"))
    named = enrich(per_customer, latest.select("customer_id", "name"), "customer_id", strategy)
    return top_k(named.select("customer_id", "name", "revenue"), [F.desc("revenue"), F.asc("customer_id")], k)


def revenue_by_category(clean: DataFrame, products: DataFrame, strategy: str = "auto") -> DataFrame:
    """Revenue per product category over orders with a known product, highest first."""
    joined = enrich(clean.select("product_id", "amount"), products.select("product_id", "category"),
                    "product_id", strategy)
    return (
        joined.groupBy("category").agg(money_sum("amount").alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc_nulls_last("category"))
    )


def signup_year(c: str = "signup_date"):
    """Year of a strictly parsed signup day; null when it does not parse."""
    return F.year(strict_date(c))


def aov_by_signup_year(clean: DataFrame, latest: DataFrame, strategy: str = "auto") -> DataFrame:
    """Mean order value by the year of the customer's current signup day (each order weighs once).

    Orders are first reduced to whole-cent sums and counts per customer, so
    the join to customers sees one row per customer and a customer with a
    large share of orders cannot skew it.  The mean is then exact.
    """
    per_customer = clean.groupBy("customer_id").agg(
        F.sum((money("amount") * 100).cast("bigint")).alias("cents"), F.count(F.lit(1)).alias("n"))
    joined = enrich(per_customer, latest.select("customer_id", "signup_date"), "customer_id", strategy)
    return (
        joined.groupBy(signup_year().alias("signup_year"))
        .agg(F.sum("cents").alias("cents"), F.sum("n").alias("n"))
        .select("signup_year", half_up_mean("cents", "n").alias("avg_order_value"))
        .orderBy(F.asc_nulls_first("signup_year"))
    )


def year_range(year: int, c: str = "ts"):
    """A half-open range over one calendar year, so it can prune files and partitions."""
    return (F.col(c) >= F.lit(f"{year}-01-01 00:00:00").cast("timestamp")) & (
        F.col(c) < F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp"))


def monthly_revenue(clean: DataFrame, year: int = 2025) -> DataFrame:
    """Revenue per month number of one year; months without orders are absent."""
    return (
        clean.filter(year_range(year))
        .groupBy(F.month("ts").alias("month"))
        .agg(money_sum("amount").alias("revenue"))
        .orderBy("month")
    )


def revenue_by_country_category(clean: DataFrame, products: DataFrame, strategy: str = "auto") -> DataFrame:
    """Revenue and order count per (order country, category) over orders with a known product."""
    joined = enrich(clean.select("product_id", "country", "amount"), products.select("product_id", "category"),
                    "product_id", strategy)
    return joined.groupBy("country", "category").agg(
        money_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))


def best_category_per_country(clean: DataFrame, products: DataFrame, strategy: str = "auto") -> DataFrame:
    """The category with the highest revenue in each order country (ties: first category)."""
    pairs = revenue_by_country_category(clean, products, strategy)
    best = top_per_group(pairs, ["country"], [F.desc("revenue"), F.asc_nulls_last("category")], 1)
    return best.select("country", "category", "revenue").orderBy(F.asc_nulls_last("country"))


def customer_order_summary(clean: DataFrame, latest: DataFrame, strategy: str = "auto") -> DataFrame:
    """Per-customer order count, revenue and first and last order time, with current name and country."""
    per_customer = clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("amount").alias("revenue"),
        F.min("ts").alias("first_order_ts"),
        F.max("ts").alias("last_order_ts"),
    )
    named = enrich(per_customer, latest.select("customer_id", "name", F.col("country").alias("customer_country")),
                   "customer_id", strategy)
    return named.select("customer_id", "name", "customer_country", "orders", "revenue",
                        "first_order_ts", "last_order_ts")


def top_customers_per_country(summary: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` highest-revenue customers within each customer country, ranked 1..n."""
    ranked = top_per_group(summary, ["customer_country"], [F.desc("revenue"), F.asc("customer_id")], n,
                           rank_col="rank")
    return ranked.select("customer_country", F.col("rank").cast("int").alias("rank"), "customer_id", "name",
                         "revenue")


def monthly_revenue_by_category(clean: DataFrame, products: DataFrame, strategy: str = "auto") -> DataFrame:
    """Revenue and orders per (year, month, category) over orders with a known product."""
    joined = enrich(clean.select("product_id", "ts", "amount"), products.select("product_id", "category"),
                    "product_id", strategy)
    return joined.groupBy(F.year("ts").alias("year"), F.month("ts").alias("month"), "category").agg(
        money_sum("amount").alias("revenue"), F.count(F.lit(1)).alias("orders"))


def cohort_revenue(clean: DataFrame, latest: DataFrame, strategy: str = "auto") -> DataFrame:
    """Buying customers, orders and revenue per (signup year, order year).

    Orders are aggregated per (customer, order year) before the join, so the
    join sees one row per customer and year, and each of those rows is one
    distinct buying customer of its cohort cell.
    """
    per_customer_year = clean.groupBy("customer_id", F.year("ts").alias("order_year")).agg(
        F.count(F.lit(1)).alias("orders"), money_sum("amount").alias("revenue"))
    joined = enrich(per_customer_year, latest.select("customer_id", "signup_date"), "customer_id", strategy)
    return joined.groupBy(signup_year().alias("signup_year"), "order_year").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
    )


CUBE = ("country", "category", "month")


def sales_cube(clean: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, distinct customers and revenue at every level of order country, category and month, totals included.

    ``by_country``, ``by_category`` and ``by_month`` tell what a row is split by.  Orders are first added up per
    customer and cell of the finest level.  Each level leads one of three orders of the columns, by which a customer's cells are sorted.
    """
    sold = enrich(clean.select("product_id", "customer_id", "country", "amount", F.trunc("ts", "month").alias("month")),
                  products.select("product_id", "category"), "product_id")
    each = sold.groupBy(*CUBE, "customer_id").agg(F.count(F.lit(1)).alias("orders"), money_sum("amount").alias("revenue")).repartition("customer_id")
    country, category, month = CUBE
    return (_levels(each, (country, category, month), (0, 1, 2, 3))
            .union(_levels(each, (category, month, country), (1, 2)))
            .union(_levels(each, (month, country, category), (1, 2))))


def _levels(each: DataFrame, order: tuple[str, ...], sizes: tuple[int, ...]) -> DataFrame:
    """The levels of the cube that are split by so many of the first columns in ``order``.

    At each level a customer is counted in the first of the cells that it joins, so that customers add up as revenue does
    and the levels are made from one row for each cell, not for each customer.
    """
    def first(size: int) -> Column:
        if size == len(order):
            return F.lit(1)
        return (F.row_number().over(Window.partitionBy("customer_id", *order[:size]).orderBy(*order[size:])) == 1).cast("int")

    counts = [f"customers_{size}" for size in sizes]
    cells = each.select("*", *[first(size).alias(c) for size, c in zip(sizes, counts)]).groupBy(*order).agg(
        *[F.sum(c).alias(c) for c in ("orders", "revenue", *counts)])
    split = [(F.grouping(c) == 0).alias(f"by_{c}") for c in CUBE]
    sums = cells.groupingSets([[F.col(c) for c in order[:size]] for size in sizes], *order).agg(
        *split, *[F.sum(c).alias(c) for c in ("orders", "revenue", *counts)])
    size_of = sum(F.col(f"by_{c}").cast("int") for c in CUBE)
    customers = F.coalesce(*[F.when(size_of == size, F.col(c)) for size, c in zip(sizes, counts)])
    return sums.select(*[f"by_{c}" for c in CUBE], *CUBE, "orders", customers.alias("customers"), F.col("revenue").cast("decimal(18,2)").alias("revenue"))


def unknown_product_orders(clean: DataFrame, products: DataFrame, strategy: str = "auto") -> DataFrame:
    """Clean orders whose product is not in the product list, per product id."""
    from orderwash.operators.joins import unmatched

    missing = unmatched(clean.select("product_id", "amount"), products, "product_id", strategy)
    return missing.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("amount").alias("revenue"))


def recent_orders_with_category(clean: DataFrame, products: DataFrame, start: str = "2025-01-01 00:00:00",
                                strategy: str = "auto") -> DataFrame:
    """Clean orders at or after ``start`` (no upper bound) with their product's category and price."""
    recent = clean.filter(F.col("ts") >= F.lit(start).cast("timestamp"))
    joined = enrich(recent, products.select("product_id", "category", "unit_price"), "product_id", strategy)
    return joined.select("product_id", "customer_id", "order_id", "amount", "country", "ts", "category",
                         "unit_price")


def revenue_by(df: DataFrame, *keys, name: str = "revenue") -> DataFrame:
    """Unrounded double sum of amounts per key (the tuning workloads' measure)."""
    return df.groupBy(*keys).agg(F.sum("amount").alias(name))


def count_by_month(df: DataFrame) -> DataFrame:
    """Rows per month number of ``ts`` (years are not separated)."""
    return df.groupBy(F.month("ts").alias("month")).agg(F.count(F.lit(1)).alias("count"))


def revenue_by_customer_country(clean: DataFrame, latest: DataFrame, strategy: str = "auto") -> DataFrame:
    """Unrounded revenue per customer country (the customer's, not the order's)."""
    customers = latest.select("customer_id", F.col("country").alias("customer_country"))
    joined = enrich(revenue_by(clean, "customer_id", name="amount"), customers, "customer_id", strategy)
    return revenue_by(joined, "customer_country")


def category_revenue_anomalies(clean: DataFrame, products: DataFrame, days: int = 28, factor: float = 3.0) -> DataFrame:
    """Days on which a category's revenue is far from that of the ``days`` days before.

    Far means more than ``factor`` sample standard deviations from the mean.  All
    categories share one calendar, from the first to the last day with an order; a day
    without orders counts as 0.00.  The first ``days`` days are never judged.
    """
    sold = enrich(clean.select("product_id", "amount", F.to_date("ts").alias("order_date")),
                  products.select("product_id", "category"), "product_id")
    daily = materialise(sold.groupBy("category", "order_date").agg(money_sum("amount").alias("revenue")))
    first, last = daily.agg(F.min("order_date"), F.max("order_date")).first()
    calendar = daily.select("category").distinct().select(
        "category", F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("order_date"))
    same = F.col("c.category").eqNullSafe(F.col("d.category")) & (F.col("c.order_date") == F.col("d.order_date"))
    series = calendar.alias("c").join(daily.alias("d"), same, "left").select(
        "c.category", "c.order_date", F.coalesce("revenue", F.lit(0)).cast("decimal(18,2)").alias("revenue"))

    before = Window.partitionBy("category").orderBy("order_date").rowsBetween(-days, -1)
    judged = series.select("*", F.count("revenue").over(before).alias("seen"), F.sum("revenue").over(before).alias("total"),
                           F.stddev_samp(F.col("revenue").cast("double")).over(before).alias("spread"))
    # Compared with the exact total, so that equal revenue on all days is never an anomaly.
    distance = F.abs(F.col("revenue") * days - F.col("total")).cast("double") / days
    return judged.filter((F.col("seen") == days) & (distance > F.col("spread") * factor)).select(
        "category", "order_date", "revenue", (F.col("total").cast("double") / days).alias("expected"), "spread")
