"""Ordered cleaning of the order feed and the customer export.

Four rules run in a fixed order and each sees only the previous rule's
survivors, so a row with several defects is counted once, under its first:

1. dedup: one row per ``order_id`` (all null ids count as one id); the
   survivor is the earliest-loaded copy, then the smallest customer_id,
   product_id, amount, ts and country, nulls last;
2. amount: present, finite and above zero;
3. time: exactly ``yyyy-MM-dd HH:mm:ss`` and a real date and time;
4. orphans: the customer_id must belong to a current customer.

The current customer is the version with the latest parseable signup day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.functions.columns import strict_date, strict_timestamp, usable_amount
from orderwash.operators.dedup import keep_first
from orderwash.operators.joins import with_strategy

ORDER_COLUMNS = ["order_id", "customer_id", "product_id", "amount", "ts", "country", "loaded_at"]
CLEAN_COLUMNS = ["customer_id", "order_id", "product_id", "amount", "country", "ts"]
# Survivor order among copies of one order id (ascending, nulls last).
SURVIVOR_ORDER = ["loaded_at", "customer_id", "product_id", "amount", "ts", "country"]

# Outcome of each deduplicated order, in rule order.
BAD_AMOUNT = "bad_amount"
BAD_TIMESTAMP = "bad_timestamp"
ORPHAN = "orphan"
CLEAN = "clean"


def dedup_orders(orders: DataFrame, survivor_order: list[str] | None = None) -> DataFrame:
    """Rule (1): one row per order id with a deterministic survivor.

    Orders from files that hold no load time are ranked by their other columns.
    """
    return keep_first(orders, ["order_id"], survivor_order or [c for c in SURVIVOR_ORDER if c in orders.columns])


def latest_customers(versions: DataFrame) -> DataFrame:
    """One current version per customer_id (null ids form one group).

    The latest strictly parsed signup day wins; versions without a usable
    day rank after dated ones; remaining ties go to the smallest name,
    country and signup_date text, nulls last.
    """
    day = strict_date("signup_date")
    return keep_first(
        versions.select("customer_id", "name", "country", "signup_date"),
        ["customer_id"],
        [(-F.unix_date(day)).alias("_newest"), "name", "country", "signup_date"],
    )


def customer_projection(latest: DataFrame) -> DataFrame:
    """Current customers with the country renamed so it cannot clash with the order country."""
    return latest.select("customer_id", "name", F.col("country").alias("customer_country"), "signup_date")


def valid_amounts(orders: DataFrame, col: str = "amount") -> DataFrame:
    """Rows whose amount is present, finite and above zero."""
    return orders.filter(usable_amount(col))


def bad_amounts(orders: DataFrame, col: str = "amount") -> DataFrame:
    """The exact complement of ``valid_amounts``."""
    return orders.filter(~usable_amount(col))


def parse_timestamps(orders: DataFrame, col: str = "ts") -> DataFrame:
    """Rows whose time parses strictly, with the text replaced by the timestamp."""
    return (
        orders.withColumn(col, strict_timestamp(col))
        .filter(F.col(col).isNotNull())
    )


def bad_timestamps(orders: DataFrame, col: str = "ts") -> DataFrame:
    """Rows whose time is missing or does not parse strictly, unchanged."""
    return orders.filter(strict_timestamp(col).isNull())


def valid_orders(orders: DataFrame) -> DataFrame:
    """Orders surviving rules (1) to (3), in the clean-orders form."""
    return (
        dedup_orders(orders).filter(usable_amount("amount"))
        .withColumn("ts", strict_timestamp("ts"))
        .filter(F.col("ts").isNotNull())
        .select(*CLEAN_COLUMNS)
    )


def clean_orders(orders: DataFrame, latest: DataFrame, strategy: str = "auto") -> DataFrame:
    """Orders surviving all four rules, as (customer_id, order_id, product_id, amount, country, ts)."""
    return valid_orders(orders).join(with_strategy(latest.select("customer_id"), strategy), "customer_id", "left_semi")


def orphan_orders(orders: DataFrame, latest: DataFrame, strategy: str = "auto") -> DataFrame:
    """Survivors of rules (1) to (3) whose customer is null or unknown."""
    return valid_orders(orders).join(with_strategy(latest.select("customer_id"), strategy), "customer_id", "left_anti")


def stage_orders(orders: DataFrame, latest: DataFrame, strategy: str = "auto",
                 survivor_order: list[str] | None = None) -> DataFrame:
    """Deduplicated orders tagged with the rule that removes them (or ``clean``).

    One shuffle on order_id for the dedup and one join against the current
    customer ids serve every later split, count and report.  Columns: the
    survivor's columns, ``ts_parsed``, ``known_customer`` and ``outcome``.
    """
    return tag_outcomes(dedup_orders(orders, survivor_order), latest, strategy)


def tag_outcomes(deduped: DataFrame, latest: DataFrame, strategy: str = "auto") -> DataFrame:
    """The second half of ``stage_orders``, for orders that have one row per id already."""
    known = with_strategy(
        latest.select("customer_id").filter(F.col("customer_id").isNotNull())
        .withColumn("known_customer", F.lit(True)),
        strategy,
    )
    parsed = deduped.withColumn("ts_parsed", strict_timestamp("ts"))
    tagged = parsed.join(known, "customer_id", "left").withColumn(
        "known_customer", F.coalesce(F.col("known_customer"), F.lit(False))
    )
    outcome = (
        F.when(~usable_amount("amount"), F.lit(BAD_AMOUNT))
        .when(F.col("ts_parsed").isNull(), F.lit(BAD_TIMESTAMP))
        .when(~F.col("known_customer"), F.lit(ORPHAN))
        .otherwise(F.lit(CLEAN))
    )
    return tagged.select(*deduped.columns, "ts_parsed", "known_customer", outcome.alias("outcome"))


def staged_split(staged: DataFrame, outcome: str) -> DataFrame:
    """Rows of one outcome in the clean-orders form."""
    return staged.filter(F.col("outcome") == outcome).select(
        "customer_id", "order_id", "product_id", "amount", "country", F.col("ts_parsed").alias("ts")
    )


LEDGER_COLUMNS = [
    "orders_start", "customers_start", "products_start", "orders_after_dedup", "duplicates_removed",
    "bad_amount_removed", "orders_after_amount_filter", "bad_timestamp_removed", "orders_after_ts_filter",
    "customer_dupes_removed", "clean_customers_count", "orphans_set_aside", "clean_rows_remaining",
]


def _row_count(df: DataFrame):
    return df.select(F.count(F.lit(1))).scalar()


def quality_ledger(orders: DataFrame, staged: DataFrame, versions: DataFrame, latest: DataFrame,
                   products: DataFrame) -> DataFrame:
    """One row counting rows in, removed and remaining at each cleaning step.

    The order measures after the dedup come from one aggregation over the
    staged orders; the input counts are scalar subqueries.
    """
    counts = staged.agg(
        _row_count(orders).alias("orders_start"),
        F.count(F.lit(1)).alias("orders_after_dedup"),
        F.count_if(F.col("outcome") == BAD_AMOUNT).alias("bad_amount_removed"),
        F.count_if(F.col("outcome") == BAD_TIMESTAMP).alias("bad_timestamp_removed"),
        F.count_if(F.col("outcome") == ORPHAN).alias("orphans_set_aside"),
        F.count_if(F.col("outcome") == CLEAN).alias("clean_rows_remaining"),
    )
    c = F.col
    customers_start = _row_count(versions)
    clean_customers = _row_count(latest)
    after_amount = c("orders_after_dedup") - c("bad_amount_removed")
    return counts.select(
        c("orders_start"),
        customers_start.alias("customers_start"),
        _row_count(products).alias("products_start"),
        c("orders_after_dedup"),
        (c("orders_start") - c("orders_after_dedup")).alias("duplicates_removed"),
        c("bad_amount_removed"),
        after_amount.alias("orders_after_amount_filter"),
        c("bad_timestamp_removed"),
        (after_amount - c("bad_timestamp_removed")).alias("orders_after_ts_filter"),
        (customers_start - clean_customers).alias("customer_dupes_removed"),
        clean_customers.alias("clean_customers_count"),
        c("orphans_set_aside"),
        c("clean_rows_remaining"),
    )


RECONCILIATION_COLUMNS = [
    "orders_start", "duplicates_removed", "bad_amount_removed", "bad_timestamp_removed",
    "orders_after_ts_filter", "orphans_counted", "clean_counted", "accounting_ok", "split_ok",
]


def reconciliation(ledger: DataFrame, clean: DataFrame, orphans: DataFrame, strict: bool = True) -> DataFrame:
    """Check the ledger against row counts taken from the clean and orphan outputs themselves.

    ``accounting_ok``: start minus duplicates, bad amounts, bad times and
    orphans equals clean.  ``split_ok``: orphans plus clean equals the rows
    left after the time rule.  With ``strict`` the checks run at once and
    fail when either is false.
    """
    c = F.col
    checked = ledger.select(
        "orders_start", "duplicates_removed", "bad_amount_removed", "bad_timestamp_removed",
        "orders_after_ts_filter",
        _row_count(orphans).alias("orphans_counted"),
        _row_count(clean).alias("clean_counted"),
    )
    accounting = (c("orders_start") - c("duplicates_removed") - c("bad_amount_removed")
                  - c("bad_timestamp_removed") - c("orphans_counted")) == c("clean_counted")
    split = (c("orphans_counted") + c("clean_counted")) == c("orders_after_ts_filter")
    result = checked.select(*checked.columns, accounting.alias("accounting_ok"), split.alias("split_ok"))
    if strict:
        row = result.first()
        if not (row.accounting_ok and row.split_ok):
            raise RuntimeError(f"reconciliation failed: {row}")
        return result.sparkSession.createDataFrame([row], result.schema)
    return result


def replay_quarantine(quarantine: DataFrame, latest: DataFrame,
                      strategy: str = "auto") -> tuple[DataFrame, DataFrame]:
    """Split saved orphans into (recovered, still_orphans) against the current customers.

    Quarantined orders already passed the dedup, amount and time rules, so
    only the orphan rule is applied again; an order whose customer has since
    appeared in the export is recovered in the clean-orders form.
    """
    ids = with_strategy(latest.select("customer_id"), strategy)
    rows = quarantine.select(*CLEAN_COLUMNS)
    return (rows.join(ids, "customer_id", "left_semi").select(*CLEAN_COLUMNS),
            rows.join(ids, "customer_id", "left_anti").select(*CLEAN_COLUMNS))
