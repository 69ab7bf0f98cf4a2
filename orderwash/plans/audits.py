"""Audits of the raw feed and the cleaning outcome.

These answer "what went wrong and where": conflicting re-sends, orders
with several defects, messy customer versions and a per-load-day ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.functions.columns import money_sum, strict_date, strict_timestamp, usable_amount
from orderwash.operators.dedup import keep_first
from orderwash.plans.cleaning import (BAD_AMOUNT, BAD_TIMESTAMP, CLEAN, CLEAN_COLUMNS, ORPHAN, parse_timestamps,
                                      valid_amounts)

VALUE_COLUMNS = ["customer_id", "product_id", "amount", "ts", "country"]


def duplicate_order_conflicts(orders: DataFrame) -> DataFrame:
    """Order ids received more than once: copies, distinct versions and whether they conflict.

    Two partial aggregations: first per (id, values), then per id, so a hot
    id is reduced before each shuffle.  Nulls compare equal and loaded_at is
    ignored.
    """
    per_version = orders.filter(F.col("order_id").isNotNull()).groupBy("order_id", *VALUE_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"))
    per_id = per_version.groupBy("order_id").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return per_id.filter(F.col("copies") >= 2).select(
        "order_id", "copies", "versions", (F.col("versions") > 1).alias("conflicting"))


def multi_defect_orders(staged: DataFrame) -> DataFrame:
    """Deduplicated orders failing at least two of the amount, time and customer rules.

    ``first_defect`` names the rule that removes the order during cleaning.
    """
    flags = staged.select(
        "order_id",
        (~usable_amount("amount")).alias("bad_amount"),
        F.col("ts_parsed").isNull().alias("bad_ts"),
        (~F.col("known_customer")).alias("orphan"),
    )
    n_bad = sum(F.col(c).cast("int") for c in ("bad_amount", "bad_ts", "orphan"))
    first = (F.when(F.col("bad_amount"), F.lit("amount"))
             .when(F.col("bad_ts"), F.lit("timestamp"))
             .otherwise(F.lit("orphan")))
    return flags.filter(n_bad >= 2).select("order_id", "bad_amount", "bad_ts", "orphan",
                                           first.alias("first_defect"))


def customer_version_audit(versions: DataFrame, latest: DataFrame) -> DataFrame:
    """Customers with several versions or unusable signup days, and the day that was kept."""
    good_day = strict_date("signup_date").isNotNull()
    keyed = versions.filter(F.col("customer_id").isNotNull())
    per_version = keyed.groupBy("customer_id", "name", "country", "signup_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~good_day).alias("bad"))
    per_customer = per_version.groupBy("customer_id").agg(
        F.sum("n").alias("versions"),
        F.count(F.lit(1)).alias("distinct_versions"),
        F.sum("bad").alias("bad_dates"),
    ).filter((F.col("versions") > 1) | (F.col("bad_dates") > 0))
    kept = latest.select("customer_id", F.col("signup_date").alias("kept_signup_date"))
    return per_customer.join(kept, "customer_id", "left").select(
        "customer_id", F.col("versions").cast("bigint").alias("versions"), "distinct_versions",
        F.col("bad_dates").cast("bigint").alias("bad_dates"), "kept_signup_date")


def quality_ledger_by_load_day(orders: DataFrame, staged: DataFrame) -> DataFrame:
    """Rows received per load day and where each went: duplicate, bad amount, bad time, orphan or clean.

    Each surviving copy is one received row with its own load time, so the
    duplicates of a day are its received rows minus its survivors.  Both
    sides are aggregated to one row per day before they are joined.
    """
    day = F.to_date("loaded_at").alias("load_date")
    received = orders.groupBy(day).agg(F.count(F.lit(1)).alias("rows_in"))
    kept = staged.groupBy(day).agg(
        F.count(F.lit(1)).alias("survivors"),
        F.count_if(F.col("outcome") == BAD_AMOUNT).alias("bad_amounts"),
        F.count_if(F.col("outcome") == BAD_TIMESTAMP).alias("bad_timestamps"),
        F.count_if(F.col("outcome") == ORPHAN).alias("orphans"),
        F.count_if(F.col("outcome") == CLEAN).alias("clean"),
    )
    return received.join(kept, "load_date", "left").select(
        "load_date", "rows_in", (F.col("rows_in") - _zero_if_null("survivors")).alias("duplicates"),
        _zero_if_null("bad_amounts").alias("bad_amounts"), _zero_if_null("bad_timestamps").alias("bad_timestamps"),
        _zero_if_null("orphans").alias("orphans"), _zero_if_null("clean").alias("clean"))


def _zero_if_null(c: str):
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def daily_revenue_on_time(staged: DataFrame, grace_days: int = 7) -> DataFrame:
    """Revenue per order day over orders loaded within ``grace_days`` after their day, and the late count."""
    clean = staged.filter(F.col("outcome") == CLEAN).select(
        F.to_date("ts_parsed").alias("order_date"), "amount", "loaded_at")
    deadline = F.date_add(F.col("order_date"), grace_days + 1).cast("timestamp")
    on_time = F.col("loaded_at") < deadline
    return clean.groupBy("order_date").agg(
        F.coalesce(money_sum(F.when(on_time, F.col("amount"))), F.lit(0).cast("decimal(18,2)")).alias("revenue"),
        F.count_if(on_time).alias("orders"),
        F.count_if(~on_time).alias("late_orders"),
    )


# Arrival delay buckets (loaded_at minus order time), upper bounds in days; the last is open.
DELAY_BUCKETS = (("under_1_day", 1), ("1_to_7_days", 7), ("7_to_31_days", 31), ("over_31_days", None))


def _delay_bucket(delay_seconds):
    expr = None
    for label, days in DELAY_BUCKETS:
        if days is None:
            return expr.otherwise(F.lit(label))
        cond = delay_seconds < F.lit(days * 86_400)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def late_orders_by_delay(staged: DataFrame) -> DataFrame:
    """Clean orders and revenue per order month and arrival-delay bucket.

    The delay is the surviving copy's load time minus its order time; an
    order loaded before its stated time counts as under one day.  Shows how
    far back monthly figures keep changing as late rows arrive.
    """
    clean = staged.filter(F.col("outcome") == CLEAN)
    delay = F.col("loaded_at").cast("long") - F.col("ts_parsed").cast("long")
    return clean.groupBy(
        F.year("ts_parsed").alias("year"), F.month("ts_parsed").alias("month"),
        _delay_bucket(delay).alias("delay_bucket"),
    ).agg(F.count(F.lit(1)).alias("orders"), money_sum("amount").alias("revenue"))


def customer_country_changes(versions: DataFrame, latest: DataFrame, clean: DataFrame) -> DataFrame:
    """Customers whose versions disagree on country, the country kept, and their clean orders.

    Versions are reduced per (customer, country) and orders per customer
    before anything is joined.
    """
    per_country = versions.filter(F.col("customer_id").isNotNull()).groupBy("customer_id", "country").agg(
        F.count(F.lit(1)).alias("n"))
    changed = per_country.groupBy("customer_id").agg(
        F.sum("n").cast("bigint").alias("versions"), F.count(F.lit(1)).alias("countries")
    ).filter(F.col("countries") > 1)
    kept = latest.select("customer_id", F.col("country").alias("kept_country"))
    orders = clean.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))
    return (
        changed.join(kept, "customer_id", "left").join(orders, "customer_id", "left")
        .select("customer_id", "versions", "countries", "kept_country",
                F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"))
    )


def restated_revenue(staged: DataFrame) -> DataFrame:
    """Per order day: revenue known when the day ended against the final figure.

    ``first_reported_revenue`` counts clean orders whose surviving copy was
    loaded before the order day ended (UTC); ``final_revenue`` counts all
    clean orders of the day; ``restated_revenue`` is the difference that late
    rows added afterwards, and ``late_orders`` how many orders that was.
    """
    clean = staged.filter(F.col("outcome") == CLEAN).select(
        F.to_date("ts_parsed").alias("order_date"), "amount", "loaded_at")
    in_time = F.col("loaded_at") < F.date_add(F.col("order_date"), 1).cast("timestamp")
    zero = F.lit(0).cast("decimal(18,2)")
    daily = clean.groupBy("order_date").agg(
        F.coalesce(money_sum(F.when(in_time, F.col("amount"))), zero).alias("first_reported_revenue"),
        money_sum("amount").alias("final_revenue"),
        F.count_if(~in_time).alias("late_orders"),
    )
    return daily.select(
        "order_date", "first_reported_revenue", "final_revenue",
        (F.col("final_revenue") - F.col("first_reported_revenue")).cast("decimal(18,2)").alias("restated_revenue"),
        "late_orders")


def last_valid_copies(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per order id, the last-loaded copy that passes every rule but the dedup, in the clean-orders form with ``loaded_at``."""
    valid = parse_timestamps(valid_amounts(orders.filter(F.col("order_id").isNotNull())))
    known = valid.join(customers.select("customer_id"), "customer_id", "left_semi")
    newest = (-F.unix_micros("loaded_at")).alias("_newest")
    return keep_first(known, ["order_id"], [newest, "customer_id", "product_id", "amount", "ts", "country"]).select(
        *CLEAN_COLUMNS, "loaded_at")


def changed_orders(clean: DataFrame, last: DataFrame) -> DataFrame:
    """Last valid copies that differ from the clean order or have none, with that order's columns as ``old_...``."""
    old = clean.select(*[F.col(c).alias(f"old_{c}") for c in CLEAN_COLUMNS])
    same = F.lit(True)
    for c in CLEAN_COLUMNS:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    return last.join(old, F.col("order_id") == F.col("old_order_id"), "left").filter(~same)


def order_corrections(clean: DataFrame, last: DataFrame) -> DataFrame:
    """Orders that their last valid copy changes or brings back, with both versions' amount and time."""
    return changed_orders(clean, last).select(
        "order_id", "old_amount", F.col("amount").alias("new_amount"), "old_ts", F.col("ts").alias("new_ts"),
        F.col("loaded_at").alias("corrected_at"))


def customer_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Customers who are ``added``, have ``left`` or have ``changed`` from one state of the customer table to the next."""
    fields = ("name", "country", "signup_date")
    a, b = (df.select(F.col("customer_id").alias(f"{side}_id"), *[F.col(c).alias(f"{side}_{c}") for c in fields]) for side, df in (("old", old), ("new", new)))
    same = F.lit(True)
    for c in fields:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = F.when(F.col("old_id").isNull(), "added").when(F.col("new_id").isNull(), "left").when(~same, "changed")
    joined = a.join(b, F.col("old_id") == F.col("new_id"), "full").withColumn("change", change).where("change is not null")
    return joined.select(F.coalesce("old_id", "new_id").alias("customer_id"), "change", *[f"{side}_{c}" for c in fields for side in ("old", "new")])
