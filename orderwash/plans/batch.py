"""The whole batch job: clean once, quarantine, account, and write the reports.

Cleaning runs once.  The current customers and the staged orders (every
deduplicated order with its outcome, partitioned by outcome) are written
as tables, and every later step reads those tables, so no report repeats
the dedup shuffle and the job survives lost executors without recomputing
from the raw feed.  Outputs of earlier runs are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.operators.dedup import keep_first
from orderwash.plans import reports
from orderwash.plans.cleaning import (
    CLEAN,
    CLEAN_COLUMNS,
    ORPHAN,
    latest_customers,
    quality_ledger,
    reconciliation,
    replay_quarantine,
    stage_orders,
    staged_split,
    tag_outcomes,
)
from orderwash.plans.landing import LANDING_SURVIVOR_ORDER
from orderwash.session import materialise, use_utc
from orderwash.sources.csv_io import read_csv, write_csv, write_quarantine
from orderwash.sources.csv_lines import typed_scan
from orderwash.sources.tables import CLEAN_ORDERS_SCHEMA, CUSTOMER_VERSIONS_SCHEMA, ORDER_CSV_SCHEMA, PRODUCTS_SCHEMA

REPORT_YEAR = 2025
# The reports are small independent jobs; this many are submitted to Spark at once.
REPORT_WRITERS = 4


def _write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def clean_and_report(spark: SparkSession, orders: DataFrame, versions: DataFrame, products: DataFrame,
                     out_dir: str, report_year: int = REPORT_YEAR) -> DataFrame:
    """Run the batch job into ``out_dir`` and return the data-quality ledger (one row).

    Writes ``latest_customers``, ``staged_orders`` and ``ledger`` (Parquet), the orphan
    quarantine ``orphan_orders`` (headed CSV, times as yyyy-MM-dd HH:mm:ss)
    and seven single-file CSV reports.  Fails unless the ledger reconciles
    with the written clean and orphan outputs.
    """
    out = out_dir.rstrip("/")
    latest = _write_table(latest_customers(versions), f"{out}/latest_customers")
    staged = _write_table(stage_orders(orders, latest), f"{out}/staged_orders", partition_by="outcome")
    clean = staged_split(staged, CLEAN)
    write_quarantine(staged_split(staged, ORPHAN), f"{out}/orphan_orders")
    orphans = read_csv(spark, f"{out}/orphan_orders", CLEAN_ORDERS_SCHEMA, line_breaks=True)

    ledger = _write_table(quality_ledger(orders, staged, versions, latest, products), f"{out}/ledger")
    reconciliation(ledger, clean, orphans, strict=True)

    write_reports(_seven_reports(spark, clean, latest, products, report_year), f"{out}/reports")
    return ledger


def _seven_reports(spark: SparkSession, clean: DataFrame, latest: DataFrame, products: DataFrame, report_year: int) -> dict[str, DataFrame]:
    return {
        "revenue_by_country": reports.revenue_by_country(clean),
        "revenue_by_country_sql": reports.revenue_by_country_sql(spark, clean),
        "top_customers": reports.top_customers(clean, latest),
        "revenue_by_category": reports.revenue_by_category(clean, products),
        "aov_by_signup_year": reports.aov_by_signup_year(clean, latest),
        "monthly_revenue": reports.monthly_revenue(clean, report_year),
        "best_category_per_country": reports.best_category_per_country(clean, products),
    }


def write_reports(frames: dict[str, DataFrame], folder: str) -> None:
    """Write each report as one headed CSV file, replacing earlier ones."""
    with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
        writes = [pool.submit(write_csv, frame, f"{folder}/{name}", True) for name, frame in frames.items()]
        for write in writes:
            write.result()


def clean_and_report_files(spark: SparkSession, orders: str, customers: str, products: str, out_dir: str,
                           report_year: int = REPORT_YEAR) -> DataFrame:
    """``clean_and_report`` over headed CSV files, such as the data generators write.

    Order files hold no load time, so among copies of an order the one with
    the smallest customer survives, then product, amount, time and country.
    """
    use_utc(spark)
    paths = {orders: ORDER_CSV_SCHEMA, customers: CUSTOMER_VERSIONS_SCHEMA, products: PRODUCTS_SCHEMA}
    frames = [read_csv(spark, path, schema, line_breaks=True) for path, schema in paths.items()]
    return clean_and_report(spark, *frames, out_dir, report_year)


STAGED_SCHEMA = ("customer_id long, order_id long, product_id long, amount double, country string, ts_parsed timestamp, "
                 "origin string, outcome string")


def _staged_by(spark: SparkSession, runs: Sequence[str]) -> DataFrame:
    """Every order that the runs decided on."""
    return reduce(DataFrame.union, [spark.read.schema(STAGED_SCHEMA).parquet(f"{run}/staged_orders") for run in runs])


def add_landed_orders(spark: SparkSession, earlier: Sequence[str], lines: DataFrame, versions: DataFrame, products: DataFrame,
                      out_dir: str, report_year: int = REPORT_YEAR) -> DataFrame:
    """The batch job's next run: newly landed order lines and a new customer export on top of earlier runs.

    ``earlier`` lists the output folders of all runs so far, oldest first: that of ``clean_and_report``, then those of
    this function.  They are only read, so a run that stopped can be repeated into the same ``out_dir``, and no old order is written
    again: the clean orders are those of all folders together.

    A landed order whose id any earlier run has seen is a duplicate, also if that order was removed (null counts as an id).
    Customers of earlier exports stay known.  Orders in quarantine whose customer has appeared are released.  ``out_dir`` gets
    the orders decided on (``staged_orders``), the customers, all orders that still wait for theirs (``orphan_orders``) and the seven reports
    over all clean orders.  Returns the orders that this run adds, with ``origin`` 'landed' or 'recovered'.
    Fails, before any report is written, unless every landed row and every waiting order is accounted for.
    """
    runs, out = [run.rstrip("/") for run in earlier], out_dir.rstrip("/")
    if out in runs:
        raise ValueError(f"{out} holds an earlier run; give each run a folder of its own")
    before = _staged_by(spark, runs)

    newest = latest_customers(versions)
    held = spark.read.schema(newest.schema).parquet(f"{runs[-1]}/latest_customers")
    listed = newest.select(F.col("customer_id").alias("listed_id"))
    gone = held.join(listed, F.col("customer_id").eqNullSafe(F.col("listed_id")), "left_anti")
    customers = _write_table(newest.unionByName(gone), f"{out}/latest_customers")

    scanned = typed_scan(lines)
    landed = materialise(keep_first(scanned, ["order_id"], LANDING_SURVIVOR_ORDER))
    # The few landed ids are looked up in the many old ones, so that they can be broadcast and the old ones needn't be shuffled.
    ids = landed.select(F.col("order_id").alias("landed_id"))
    seen = materialise(before.select(F.col("order_id").alias("seen_id"))
                       .join(ids, F.col("seen_id").eqNullSafe(F.col("landed_id")), "left_semi").distinct())
    new = landed.join(seen, F.col("order_id").eqNullSafe(F.col("seen_id")), "left_anti")
    decided = tag_outcomes(new, customers).withColumn("origin", F.lit("landed"))

    quarantine = read_csv(spark, f"{runs[-1]}/orphan_orders", CLEAN_ORDERS_SCHEMA, line_breaks=True)
    recovered, waiting = replay_quarantine(quarantine, customers)
    recovered = recovered.withColumnRenamed("ts", "ts_parsed").withColumns({"origin": F.lit("recovered"), "outcome": F.lit(CLEAN)})
    columns = [c.split()[0] for c in STAGED_SCHEMA.split(", ")]
    staged = _write_table(decided.select(columns).unionByName(recovered.select(columns)), f"{out}/staged_orders", partition_by="outcome")
    write_quarantine(waiting.unionByName(staged_split(staged, ORPHAN)), f"{out}/orphan_orders")

    written = staged.agg(F.count_if(F.col("origin") == "landed").alias("landed"), F.count_if(F.col("origin") == "recovered").alias("recovered"),
                         F.count_if(F.col("outcome") == ORPHAN).alias("orphans")).first()
    still = read_csv(spark, f"{out}/orphan_orders", CLEAN_ORDERS_SCHEMA, line_breaks=True).count()
    # Copies are counted from the raw rows, not from what the dedup left over.
    rows, distinct = scanned.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    copies, repeats = rows - distinct, seen.count()
    if rows - copies - repeats != written.landed or quarantine.count() - written.recovered + written.orphans != still:
        raise RuntimeError(f"the run doesn't add up: {rows} landed rows, {copies} copies, {repeats} seen before, {written}, {still} in quarantine")

    clean = staged_split(_staged_by(spark, [*runs, out]), CLEAN)
    write_reports(_seven_reports(spark, clean, customers, products, report_year), f"{out}/reports")
    return staged.where(F.col("outcome") == CLEAN).withColumnRenamed("ts_parsed", "ts").select(*CLEAN_COLUMNS, "origin")


def recover_orphans(spark: SparkSession, quarantine: str, clean: str, customers: DataFrame) -> DataFrame:
    """Release quarantined orders whose customer is in a later export, and return them.

    ``quarantine`` is a folder that ``write_quarantine`` filled and ``clean`` a
    Parquet table of clean orders.  Recovered orders are added to the table and
    leave the quarantine.  A run that stopped between the two can be repeated:
    orders that the table already holds are not added again.
    """
    held = read_csv(spark, quarantine, CLEAN_ORDERS_SCHEMA, line_breaks=True)
    recovered, waiting = (materialise(part) for part in replay_quarantine(held, customers))
    added = spark.read.schema(CLEAN_ORDERS_SCHEMA).parquet(clean).select(F.col("order_id").alias("added_id"))
    new = recovered.join(added, F.col("order_id").eqNullSafe(F.col("added_id")), "left_anti")
    materialise(new).write.mode("append").parquet(clean)
    write_quarantine(waiting, quarantine)
    return recovered
