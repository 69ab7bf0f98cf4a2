"""Distributed generators of realistic dirty order data.

Every random draw is a hash of (seed, row id, draw name), so the same
parameters give the same rows under any partitioning or cluster size, and
rows are produced by ``spark.range`` in parallel with no driver-side loop.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Product categories, drawn uniformly.
CATEGORIES = ["electronics", "clothing", "grocery", "books", "sports", "beauty", "toys", "home"]
# Order and customer countries with their percentage weights (NP is the hot key).
COUNTRIES = ["NP", "US", "IN", "JP", "AU", "DE", "GB", "BR"]
COUNTRY_WEIGHTS = [60, 8, 8, 6, 5, 5, 4, 4]
# Given names and family names composed into customer names.
FIRST_NAMES = ["Ada", "Bruno", "Chloe", "Dara", "Emil", "Farah", "Goran", "Hana",
               "Ivo", "Jonas", "Kavya", "Lina", "Marco", "Noor", "Omar", "Petra"]
LAST_NAMES = ["Almeida", "Berg", "Castro", "Dubois", "Eriksen", "Fischer", "Garcia",
              "Haddad", "Ivanova", "Jensen", "Kimura", "Lindgren"]

SIGNUP_START, SIGNUP_END = date(2020, 1, 1), date(2025, 6, 30)
ORDER_START = datetime(2023, 1, 1, tzinfo=timezone.utc)
ORDER_END = datetime(2026, 6, 30, tzinfo=timezone.utc)
MEAN_AMOUNT_ABOVE_ONE = 80.0

# Defect rates injected into generated orders.
DEFECT_RATES = {
    "orphan": 0.01,
    "bad_amount": 0.01,
    "missing_amount": 0.005,
    "bad_ts": 0.005,
    "copy": 0.02,
}
ORPHAN_ID_SPAN = 500
SECOND_VERSION_SHARE = 0.03
# Ids among which second versions are drawn at once.
ID_BLOCK = 100_000


def uniform(seed: int, draw: str, row: str | Column = "id") -> Column:
    """A uniform double in [0, 1) from the hash of (seed, draw name, row id)."""
    r = F.col(row) if isinstance(row, str) else row
    h = F.xxhash64(F.lit(seed), F.lit(draw), r)
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def uniform_int(seed: int, draw: str, low: int, high: int, row: str | Column = "id") -> Column:
    """A uniform integer in [low, high], both ends possible."""
    return (F.lit(low) + F.floor(uniform(seed, draw, row) * (high - low + 1))).cast("bigint")


def pick(values: list[str], u: Column) -> Column:
    """One of ``values`` with equal chance, for a uniform ``u``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), (F.floor(u * len(values)) + 1).cast("int"))


def weighted(values: list[str], weights: list[float], u: Column) -> Column:
    """One of ``values`` with chance proportional to ``weights``, for a uniform ``u``."""
    total = float(sum(weights))
    expr = None
    cumulative = 0.0
    for value, weight in zip(values[:-1], weights[:-1]):
        cumulative += weight / total
        expr = (F.when(u < cumulative, F.lit(value)) if expr is None else expr.when(u < cumulative, F.lit(value)))
    return expr.otherwise(F.lit(values[-1])) if expr is not None else F.lit(values[-1])


def _ids(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    return spark.range(1, n + 1, numPartitions=partitions)


def generate_products(spark: SparkSession, n: int = 500, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``n`` products with a uniform category and a uniform price of 1.00 to 500.00."""
    cents = uniform_int(seed, "unit_price", 100, 50_000)
    return _ids(spark, n, partitions).select(
        F.col("id").alias("product_id"),
        pick(CATEGORIES, uniform(seed, "category")).alias("category"),
        (cents.cast("double") / 100).alias("unit_price"),
    )


def random_share(rows: DataFrame, n: int, share: float, seed: int, draw: str) -> DataFrame:
    """Exactly floor(``share`` * ``n``) random rows of ``rows``, whose ``id`` runs from 1 to ``n``.

    Each block of ids gives the rows with its lowest draws, as many as the
    share of all ids up to its end exceeds that up to its start.
    """
    block = F.floor((F.col("id") - 1) / ID_BLOCK)
    quota = F.floor(F.lit(share) * F.least((block + 1) * ID_BLOCK, F.lit(n))) - F.floor(F.lit(share) * (block * ID_BLOCK))
    rank = F.row_number().over(Window.partitionBy("_block").orderBy("_draw", "id"))
    return (rows.withColumn("_block", block).withColumn("_draw", uniform(seed, draw))
            .withColumn("_rank", rank).filter(F.col("_rank") <= quota).drop("_block", "_draw", "_rank"))


def generate_customers(spark: SparkSession, n: int = 10_000, seed: int = 42,
                       partitions: int | None = None) -> DataFrame:
    """Customers 1..n plus a second version for exactly floor(3% of n) of them.

    A second version keeps the name and country and redraws the signup day.
    """
    span = (SIGNUP_END - SIGNUP_START).days

    def signup(draw: str) -> Column:
        return F.date_format(F.date_add(F.lit(SIGNUP_START.isoformat()).cast("date"),
                                        uniform_int(seed, draw, 0, span).cast("int")), "yyyy-MM-dd")

    base = _ids(spark, n, partitions).select(
        F.col("id"),
        F.concat_ws(" ", pick(FIRST_NAMES, uniform(seed, "first_name")),
                    pick(LAST_NAMES, uniform(seed, "last_name"))).alias("name"),
        weighted(COUNTRIES, COUNTRY_WEIGHTS, uniform(seed, "customer_country")).alias("country"),
    )
    first = base.select(F.col("id").alias("customer_id"), "name", "country", signup("signup").alias("signup_date"))
    second = random_share(base, n, SECOND_VERSION_SHARE, seed, "second_version").select(
        F.col("id").alias("customer_id"), "name", "country", signup("second_signup").alias("signup_date"))
    return first.unionByName(second)


def _wall_clock_text(offset: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` for ``offset`` seconds after the start of the order span.

    Built from day and second arithmetic, so the text does not depend on the
    session time zone.
    """
    day = F.date_add(F.lit(ORDER_START.date().isoformat()).cast("date"), (offset / 86_400).cast("int"))
    second = F.pmod(offset, F.lit(86_400))
    clock = F.format_string("%02d:%02d:%02d", (second / 3600).cast("int"), (F.pmod(second, F.lit(3600)) / 60)
                            .cast("int"), F.pmod(second, F.lit(60)).cast("int"))
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "), clock)


def generate_orders(spark: SparkSession, n: int = 1_000_000, customers: int = 10_000, products: int = 500,
                    seed: int = 42, partitions: int | None = None) -> DataFrame:
    """Clean orders 1..n: uniform customer, product and time, exponential amount, skewed country."""
    seconds = int((ORDER_END - ORDER_START).total_seconds())
    exponential = -MEAN_AMOUNT_ABOVE_ONE * F.log(1 - uniform(seed, "amount"))
    ts = _wall_clock_text(uniform_int(seed, "ts", 0, seconds))
    return _ids(spark, n, partitions).select(
        F.col("id").alias("order_id"),
        uniform_int(seed, "customer_id", 1, customers).alias("customer_id"),
        uniform_int(seed, "product_id", 1, products).alias("product_id"),
        F.round(1 + exponential, 2).alias("amount"),
        ts.alias("ts"),
        weighted(COUNTRIES, COUNTRY_WEIGHTS, uniform(seed, "order_country")).alias("country"),
    )


def inject_defects(orders: DataFrame, customers: int = 10_000, seed: int = 42,
                   rates: dict[str, float] | None = None) -> DataFrame:
    """Add orphans, bad or missing amounts and bad times, then append exact copies.

    Each order draws its defects independently; about ``rates['copy']`` of
    the resulting rows are appended again unchanged.
    """
    r = {**DEFECT_RATES, **(rates or {})}
    row = F.col("order_id")
    orphan_id = uniform_int(seed, "orphan_id", customers + 1, customers + ORPHAN_ID_SPAN, row)
    negative_cents = uniform_int(seed, "negative_amount", 0, 20_000, row)
    amount_draw = uniform(seed, "amount_defect", row)
    dirty = orders.select(
        "order_id",
        F.when(uniform(seed, "orphan", row) < r["orphan"], orphan_id).otherwise(F.col("customer_id"))
        .alias("customer_id"),
        "product_id",
        F.when(amount_draw < r["bad_amount"], (-negative_cents).cast("double") / 100)
        .when(amount_draw < r["bad_amount"] + r["missing_amount"], F.lit(None).cast("double"))
        .otherwise(F.col("amount")).alias("amount"),
        F.when(uniform(seed, "bad_ts", row) < r["bad_ts"], F.lit("not-a-date")).otherwise(F.col("ts")).alias("ts"),
        "country",
    )
    copies = dirty.filter(uniform(seed, "copy", row) < r["copy"])
    return dirty.unionByName(copies)
