"""Published reports brought up to date by signed changes.

Every report follows from a few tables of revenue and order counts.  A corrected order takes its old version out of them
(sign -1) and adds its new one (sign 1), so that an update reads the corrections and those tables, and no other orders.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.functions.columns import half_up_mean, money
from orderwash.operators.joins import enrich
from orderwash.operators.ranking import top_k, top_per_group
from orderwash.plans.audits import changed_orders
from orderwash.plans.cleaning import CLEAN_COLUMNS
from orderwash.plans.reports import signup_year, year_range

# The tables behind the reports, with their keys.
TOTALS = {"by_country": ["country"], "by_customer": ["customer_id"], "by_category": ["country", "category"], "by_month": ["month"]}


def signed_changes(clean: DataFrame, last: DataFrame) -> DataFrame:
    """Old versions of corrected orders with ``sign`` -1 and new ones with 1, in the clean-orders form."""
    changed = changed_orders(clean, last)
    new = F.struct(*CLEAN_COLUMNS, F.lit(1).alias("sign"))
    old = F.struct(*[F.col(f"old_{c}").alias(c) for c in CLEAN_COLUMNS], F.lit(-1).alias("sign"))
    return changed.select(F.explode(F.array(new, old)).alias("o")).select("o.*").where("sign = 1 or order_id is not null")


def report_totals(orders: DataFrame, products: DataFrame, year: int) -> dict[str, DataFrame]:
    """Revenue and number of orders by country, customer, country and category, and month of ``year``.

    Orders may have a ``sign``; without one they are added.
    """
    sign = F.col("sign") if "sign" in orders.columns else F.lit(1)
    rows = orders.withColumn("month", F.month("ts")).withColumn("revenue", money("amount") * sign).withColumn("orders", sign)
    sources = {"by_category": enrich(rows, products.select("product_id", "category"), "product_id"), "by_month": rows.where(year_range(year))}
    return {name: _added(sources.get(name, rows), keys) for name, keys in TOTALS.items()}


def _added(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("revenue").cast("decimal(18,2)").alias("revenue"), F.sum("orders").cast("bigint").alias("orders"))


def apply_changes(totals: dict[str, DataFrame], changes: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The totals with the signed ones of changed orders added; entries without any order left disappear."""
    return {name: _added(totals[name].unionByName(changes[name]), keys).where("orders > 0") for name, keys in TOTALS.items()}


def reports_from_totals(totals: dict[str, DataFrame], latest: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The seven reports of the batch job, each with the rows and order it has over the orders themselves."""
    by_country = totals["by_country"].orderBy(F.desc("revenue"), F.asc_nulls_last("country"))
    customers = enrich(totals["by_customer"], latest.select("customer_id", "name", "signup_date"), "customer_id")
    years = customers.groupBy(signup_year().alias("signup_year")).agg(F.sum((F.col("revenue") * 100).cast("bigint")).alias("cents"), F.sum("orders").alias("n"))
    categories = totals["by_category"].groupBy("category").agg(F.sum("revenue").cast("decimal(18,2)").alias("revenue"))
    best = top_per_group(totals["by_category"], ["country"], [F.desc("revenue"), F.asc_nulls_last("category")], 1)
    return {
        "revenue_by_country": by_country.select("country", "revenue", "orders"),
        "revenue_by_country_sql": by_country.select("country", F.col("revenue").cast("double").alias("revenue"), "orders"),
        "top_customers": top_k(customers.select("customer_id", "name", "revenue"), [F.desc("revenue"), F.asc("customer_id")], k),
        "revenue_by_category": categories.orderBy(F.desc("revenue"), F.asc_nulls_last("category")),
        "aov_by_signup_year": years.select("signup_year", half_up_mean("cents", "n").alias("avg_order_value")).orderBy(F.asc_nulls_first("signup_year")),
        "monthly_revenue": totals["by_month"].select("month", "revenue").orderBy("month"),
        "best_category_per_country": best.select("country", "category", "revenue").orderBy(F.asc_nulls_last("country")),
    }


def changed_figures(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """Each figure of six reports that differs between two states of them, with both values.

    The rows of a report are told apart by ``country``, ``customer_id``, ``category`` and ``period`` (month or signup year).
    """
    kinds = {"country": "string", "customer_id": "bigint", "category": "string", "period": "int"}

    def figures(name: str, report: DataFrame, side: str) -> DataFrame:
        for column in ("month", "signup_year"):
            report = report.withColumnRenamed(column, "period")
        value = F.col("avg_order_value" if "avg_order_value" in report.columns else "revenue").cast("decimal(18,2)")
        keys = [(F.col(c) if c in report.columns else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()]
        return report.select(F.lit(name).alias("report"), *keys, *[(value if side == s else F.lit(None).cast("decimal(18,2)")).alias(f"{s}_value") for s in ("old", "new")])

    names = [name for name in new if name != "revenue_by_country_sql"]
    rows = reduce(DataFrame.union, [figures(name, state[name], side) for name in names for side, state in (("old", old), ("new", new))])
    sides = rows.groupBy("report", *kinds).agg(F.max("old_value").alias("old_value"), F.max("new_value").alias("new_value"))
    return sides.where(~F.col("old_value").eqNullSafe(F.col("new_value")))
