"""Ready-to-run jobs: each reads the raw tables from a folder and returns its result.

Every function takes ``(spark, folder)`` where ``folder`` holds
``order_rows``, ``customer_versions``, ``products`` and ``order_csv_lines``
as Parquet.  Jobs that write (sinks, quarantines, the batch job) put their
outputs under the session's shared folder (``spark.checkpoint.dir``) and
replace earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.functions.columns import strict_date
from orderwash.operators.periods import join_valid_on, valid_periods
from orderwash.operators.skew import key_skew_profile as _key_skew_profile
from orderwash.operators.skew import partition_skew_profile as _partition_skew_profile
from orderwash.plans import (audits, bands, batch, cleaning, corrections, landing, reports, retention, segments,
                             shifts, sketches, tuning)
from orderwash.session import materialise, use_utc, work_path
from orderwash.sources import csv_io, csv_lines, generate, tables


class Inputs:
    """The raw tables of one folder, with the cleaning steps built lazily on top."""

    def __init__(self, spark: SparkSession, folder: str):
        use_utc(spark)
        self.spark = spark
        self.folder = folder
        self.orders = tables.order_rows(spark, folder)
        self.versions = tables.customer_versions(spark, folder)
        self.products = tables.products(spark, folder)

    @property
    def lines(self) -> DataFrame:
        return tables.order_csv_lines(self.spark, self.folder)

    @property
    def latest(self) -> DataFrame:
        return cleaning.latest_customers(self.versions)

    @property
    def clean(self) -> DataFrame:
        # Ids come straight from the export: a window above it would keep Spark from splitting a hot customer.
        return cleaning.clean_orders(self.orders, self.versions)

    @property
    def valid(self) -> DataFrame:
        """Orders before the customer rule.

        What is added up per customer starts from these and meets the customers afterwards, with one
        row for each, so that no task gets all orders of a hot customer.
        """
        return cleaning.valid_orders(self.orders)

    @property
    def orphans(self) -> DataFrame:
        return cleaning.orphan_orders(self.orders, self.versions)

    @property
    def staged(self) -> DataFrame:
        # The distinct ids are written first, for the same reason.
        return cleaning.stage_orders(self.orders, materialise(self.versions.select("customer_id").distinct()))

    @property
    def ledger(self) -> DataFrame:
        return cleaning.quality_ledger(self.orders, self.staged, self.versions, self.latest, self.products)


# Cleaning steps ---------------------------------------------------------------

def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders surviving dedup, amount, time and orphan rules, in that order."""
    return Inputs(spark, folder).clean


def latest_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One current version per customer (latest parseable signup day)."""
    return Inputs(spark, folder).latest


def customer_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Current customers with their country renamed to customer_country."""
    return cleaning.customer_projection(Inputs(spark, folder).latest)


def dedup_orders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per order id from the raw feed, the earliest-loaded copy surviving."""
    return cleaning.dedup_orders(Inputs(spark, folder).orders)


def valid_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose amount is present, finite and positive."""
    return cleaning.valid_amounts(Inputs(spark, folder).orders)


def bad_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose amount is missing, zero, negative or not finite."""
    return cleaning.bad_amounts(Inputs(spark, folder).orders)


def parse_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose time parses strictly, with ts as a timestamp."""
    return cleaning.parse_timestamps(Inputs(spark, folder).orders)


def bad_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose time is missing or not exactly yyyy-MM-dd HH:mm:ss."""
    return cleaning.bad_timestamps(Inputs(spark, folder).orders)


def matched_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose customer id occurs in the customer export (never multiplied)."""
    from orderwash.operators.joins import matched

    inputs = Inputs(spark, folder)
    return matched(inputs.orders, inputs.versions, "customer_id")


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders removed by the orphan rule, saved to the quarantine folder as headed CSV and read back."""
    inputs = Inputs(spark, folder)
    path = work_path(spark, "orphan_orders")
    csv_io.write_quarantine(inputs.orphans, path)
    return csv_io.read_csv(spark, path, tables.CLEAN_ORDERS_SCHEMA, line_breaks=True)


def quality_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Rows in, removed and remaining at each cleaning step (one row)."""
    return Inputs(spark, folder).ledger


def reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Check the ledger against counts of the produced clean and orphan outputs; fails when they disagree."""
    inputs = Inputs(spark, folder)
    return cleaning.reconciliation(inputs.ledger, inputs.clean, inputs.orphans, strict=True)


def multi_defect_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated orders breaking two or more rules, with the rule that removes them."""
    return audits.multi_defect_orders(Inputs(spark, folder).staged)


def duplicate_order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids received more than once, and whether their copies disagree."""
    return audits.duplicate_order_conflicts(Inputs(spark, folder).orders)


def customer_version_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with several versions or unusable signup days."""
    inputs = Inputs(spark, folder)
    return audits.customer_version_audit(inputs.versions, inputs.latest)


def quality_ledger_by_load_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rows received per load day and the outcome of each."""
    inputs = Inputs(spark, folder)
    return audits.quality_ledger_by_load_day(inputs.orders, inputs.staged)


def daily_revenue_on_time(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per order day over orders that arrived within a week, and the late count."""
    return audits.daily_revenue_on_time(Inputs(spark, folder).staged)


def late_orders_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders and revenue per order month and arrival-delay bucket."""
    return audits.late_orders_by_delay(Inputs(spark, folder).staged)


def restated_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per order day: revenue known when the day ended, the final figure, and what late rows added."""
    return audits.restated_revenue(Inputs(spark, folder).staged)


def customer_country_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose versions disagree on country, with the kept country and clean-order count."""
    inputs = Inputs(spark, folder)
    return audits.customer_country_changes(inputs.versions, inputs.latest, inputs.valid)


# Reports -------------------------------------------------------------------------

def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per order country, highest revenue first."""
    return reports.revenue_by_country(Inputs(spark, folder).clean)


def revenue_by_country_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per order country through SQL text over a view of clean orders."""
    return reports.revenue_by_country_sql(spark, Inputs(spark, folder).clean)


def api_sql_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Rows on which the API and SQL forms of revenue by country differ (none on a correct build)."""
    clean = Inputs(spark, folder).clean
    return reports.api_sql_parity(reports.revenue_by_country(clean), reports.revenue_by_country_sql(spark, clean))


def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-revenue customers with their current name."""
    inputs = Inputs(spark, folder)
    return reports.top_customers(inputs.valid, inputs.latest)


def revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per product category, highest first."""
    inputs = Inputs(spark, folder)
    return reports.revenue_by_category(inputs.clean, inputs.products)


def aov_by_signup_year(spark: SparkSession, folder: str) -> DataFrame:
    """Mean order value by the year of the customer's current signup day."""
    inputs = Inputs(spark, folder)
    return reports.aov_by_signup_year(inputs.valid, inputs.latest)


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per month of 2025."""
    return reports.monthly_revenue(Inputs(spark, folder).clean, 2025)


def best_category_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """The best-selling category in each order country."""
    inputs = Inputs(spark, folder)
    return reports.best_category_per_country(inputs.clean, inputs.products)


def revenue_by_country_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per (order country, category)."""
    inputs = Inputs(spark, folder)
    return reports.revenue_by_country_category(inputs.clean, inputs.products)


def customer_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-customer orders, revenue and first and last order time."""
    inputs = Inputs(spark, folder)
    return reports.customer_order_summary(inputs.valid, inputs.latest)


def top_customers_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """The three highest-revenue customers in each customer country."""
    inputs = Inputs(spark, folder)
    return reports.top_customers_per_country(reports.customer_order_summary(inputs.valid, inputs.latest), 3)


def monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and orders per (year, month, category)."""
    inputs = Inputs(spark, folder)
    return reports.monthly_revenue_by_category(inputs.clean, inputs.products)


def cohort_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, orders and revenue per (signup year, order year)."""
    inputs = Inputs(spark, folder)
    return reports.cohort_revenue(inputs.valid, inputs.latest)


def unknown_product_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders whose product is missing from the product list, per product id."""
    inputs = Inputs(spark, folder)
    return reports.unknown_product_orders(inputs.clean, inputs.products)


def category_revenue_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a category sold far more or less than in the four weeks before."""
    inputs = Inputs(spark, folder)
    return reports.category_revenue_anomalies(inputs.clean, inputs.products)


def customer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and revenue of every buying customer, each scored from 1 to 5 against all others."""
    inputs = Inputs(spark, folder)
    return segments.customer_rfm_scores(inputs.valid, inputs.versions)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that customers buy on the same day, and how much more often than chance."""
    inputs = Inputs(spark, folder)
    return segments.products_bought_together(inputs.valid, inputs.versions)


def products_bought_next(spark: SparkSession, folder: str) -> DataFrame:
    """How many customers buy one product within 30 days after another."""
    inputs = Inputs(spark, folder)
    return retention.products_bought_next(inputs.valid, inputs.versions)


def time_to_next_order(spark: SparkSession, folder: str) -> DataFrame:
    """Days until customers buy again, per customer country, with the share still waiting."""
    inputs = Inputs(spark, folder)
    return retention.time_to_next_order(inputs.valid, inputs.latest)


def active_customers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated daily, weekly and four-weekly active customers, from daily sketches that are written as a table."""
    path = work_path(spark, "daily_customer_sketches")
    return retention.active_customers_by_day(landing.write_table(retention.daily_customer_sketches(Inputs(spark, folder).clean), path))


def lasting_revenue_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods of steady daily revenue of every category and product."""
    inputs = Inputs(spark, folder)
    return shifts.lasting_revenue_shifts(inputs.clean, inputs.products)


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, customers and revenue at every level of country, category and month."""
    inputs = Inputs(spark, folder)
    return reports.sales_cube(inputs.clean, inputs.products)


def orders_with_customer_at_order_time(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders with the customer's name and country on the day of the order; the customer history is written as a table."""
    inputs = Inputs(spark, folder)
    history = valid_periods(inputs.versions.select("customer_id", F.col("name").alias("customer_name"), F.col("country").alias("customer_country"), "signup_date"),
                            "customer_id", strict_date("signup_date"), ["customer_name", "customer_country"]).drop("signup_date")
    history = landing.write_table(history, work_path(spark, "customer_history"))
    joined = join_valid_on(inputs.clean, history, "customer_id", F.to_date("ts"))
    return joined.select(*cleaning.CLEAN_COLUMNS, "customer_name", "customer_country", "valid_from")


def size_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders per size band (built-in expression)."""
    return bands.size_band_counts(Inputs(spark, folder).clean)


def size_band_counts_udf(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders per size band through a Python scalar function."""
    return bands.size_band_counts(Inputs(spark, folder).clean, impl="udf")


def size_band_parity(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus rows between the two band forms; the job fails if there are any."""
    clean = Inputs(spark, folder).clean
    return bands.size_band_parity(bands.size_band_counts(clean), bands.size_band_counts(clean, impl="udf"))


def size_band_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders per (order country, size band)."""
    return bands.size_band_by_country(Inputs(spark, folder).clean)


def approx_distinct_customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying customers per order country."""
    return sketches.approx_distinct_customers_by_country(Inputs(spark, folder).clean)


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile amounts per order country."""
    return sketches.approx_amount_quantiles(Inputs(spark, folder).clean)


def approx_top_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers holding at least one percent of clean orders."""
    inputs = Inputs(spark, folder)
    return sketches.heavy_hitter_customers(inputs.valid, 0.01, inputs.versions)


# Tuning workloads -------------------------------------------------------------------

def revenue_by_customer_country(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded revenue per customer country (join chosen by Spark)."""
    inputs = Inputs(spark, folder)
    return reports.revenue_by_customer_country(inputs.valid, inputs.latest)


def customer_country_revenue_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per customer country through a sort-merge join."""
    inputs = Inputs(spark, folder)
    return tuning.customer_country_revenue_merge(cleaning.valid_orders(inputs.orders), materialise(inputs.latest))


def customer_country_revenue_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per customer country with the current customers broadcast."""
    inputs = Inputs(spark, folder)
    return tuning.customer_country_revenue_broadcast(cleaning.valid_orders(inputs.orders), inputs.latest)


def customer_country_revenue_sized(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per customer country with the shuffle sized to twice the cores for this job only."""
    inputs = Inputs(spark, folder)
    return tuning.customer_country_revenue_sized(inputs.valid, inputs.latest)


def skewed_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per order country, checked equal with adaptive execution off and on."""
    return tuning.skewed_revenue(Inputs(spark, folder).clean)


_recent_orders: dict[tuple[str, str], tuning.SharedResult] = {}


def _shared_recent(spark: SparkSession, folder: str) -> tuning.SharedResult:
    """The recent orders of a folder, which the two reports below share; a new one once both have been made."""
    key = (spark.sparkContext.applicationId, folder)
    if key not in _recent_orders or _recent_orders[key].released:
        inputs = Inputs(spark, folder)
        recent = reports.recent_orders_with_category(inputs.clean, inputs.products)
        _recent_orders[key] = tuning.SharedResult(recent, ["by_category", "by_month"])
    return _recent_orders[key]


def recent_orders_with_category(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders since 2025-01-01 with their product's category and price, kept until both reports below have read them."""
    return _shared_recent(spark, folder).frame


def cached_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per category over the shared recent orders."""
    with _shared_recent(spark, folder).used_by("by_category") as recent:
        return materialise(tuning.cached_revenue_by_category(recent))


def cached_orders_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per month number over the shared recent orders."""
    with _shared_recent(spark, folder).used_by("by_month") as recent:
        return materialise(tuning.cached_orders_by_month(recent))


def key_skew_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per order country of the clean orders: groups, median, maximum and hottest key."""
    return _key_skew_profile(Inputs(spark, folder).clean, ["country"])


def partition_skew_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per shuffle partition when clean orders are partitioned by order country."""
    from orderwash.plans.tuning import default_shuffle_width

    return _partition_skew_profile(spark, Inputs(spark, folder).clean, ["country"], default_shuffle_width(spark))


def tuning_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Time the five before-and-after comparisons and check each pair agrees."""
    inputs = Inputs(spark, folder)
    return tuning.tuning_comparison(spark, inputs.clean, inputs.latest, inputs.products)


# Sources and sinks ----------------------------------------------------------------

def csv_typed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV lines parsed into typed order rows, bound by position."""
    return csv_lines.typed_scan(Inputs(spark, folder).lines)


def csv_header_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed file's header, whether it matches, and its data-line count."""
    return csv_lines.header_validation(Inputs(spark, folder).lines)


def malformed_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed data lines that do not fit the layout, written to a quarantine folder."""
    path = work_path(spark, "malformed_csv_lines")
    return landing.write_table(csv_lines.malformed_lines(Inputs(spark, folder).lines), path)


def csv_orders_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Clean orders from landed CSV text, written as a table."""
    inputs = Inputs(spark, folder)
    return landing.land_orders(spark, inputs.lines, inputs.versions, work_path(spark, "csv_orders_clean"))


def csv_sink_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by country written as one headed CSV file and read back."""
    from orderwash.plans.reports import revenue_by_country as report

    path = work_path(spark, "revenue_by_country_csv")
    csv_io.write_csv(report(Inputs(spark, folder).clean), path, single_file=True)
    return csv_io.read_csv(spark, path, reports.REVENUE_BY_COUNTRY_SCHEMA, line_breaks=True)


def quarantine_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The orphan quarantine written as headed CSV and read back for replay."""
    inputs = Inputs(spark, folder)
    path = work_path(spark, "orphan_quarantine")
    csv_io.write_quarantine(inputs.orphans, path)
    return csv_io.read_csv(spark, path, tables.CLEAN_ORDERS_SCHEMA, line_breaks=True)


def clean_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """The whole batch job; returns the ledger and writes every output."""
    inputs = Inputs(spark, folder)
    return batch.clean_and_report(spark, inputs.orders, inputs.versions, inputs.products,
                                  work_path(spark, "clean_and_report"))


def clean_and_report_next_run(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that the batch job's next run adds: landed ones and ones released from quarantine; writes every output anew.

    The first run takes the order feed and the customer export, the next one the landed files and the later export.
    """
    inputs = Inputs(spark, folder)
    first, second = work_path(spark, "next_run", "first"), work_path(spark, "next_run", "second")
    batch.clean_and_report(spark, inputs.orders, inputs.versions, inputs.products, first)
    later = tables.read_table(spark, folder, "customer_versions_later")
    return batch.add_landed_orders(spark, [first], inputs.lines, later, inputs.products, second)


def orphan_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined orders whose customer has appeared in the next customer export; they join the clean orders."""
    inputs = Inputs(spark, folder)
    quarantine, clean = work_path(spark, "orphan_recovery", "orphans"), work_path(spark, "orphan_recovery", "clean")
    csv_io.write_quarantine(inputs.orphans, quarantine)
    landing.write_table(inputs.clean, clean)
    return batch.recover_orphans(spark, quarantine, clean, tables.read_table(spark, folder, "customer_versions_later"))


def apply_order_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Orders that a corrected re-send changes or brings back; writes the clean orders with all corrections."""
    inputs = Inputs(spark, folder)
    last = materialise(audits.last_valid_copies(inputs.orders, inputs.versions))
    clean = materialise(inputs.clean)
    # Every clean order with an id has a last valid copy; the one without an id stays as it is.
    corrected = last.select(*cleaning.CLEAN_COLUMNS).unionByName(clean.filter(F.col("order_id").isNull()))
    landing.write_table(corrected, work_path(spark, "corrected_orders"))
    return audits.order_corrections(clean, last)


def correct_published_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Report figures that corrected orders change, with old and new value; writes the corrected reports.

    The totals behind the published reports are written first, and then only changed by the corrections.
    """
    inputs = Inputs(spark, folder)
    path = work_path(spark, "published")
    clean = materialise(inputs.clean)
    totals = {name: landing.write_table(df, f"{path}/totals/{name}")
              for name, df in corrections.report_totals(clean, inputs.products, batch.REPORT_YEAR).items()}
    latest = materialise(inputs.latest)
    changes = materialise(corrections.signed_changes(clean, audits.last_valid_copies(inputs.orders, inputs.versions)))
    corrected = corrections.apply_changes(totals, corrections.report_totals(changes, inputs.products, batch.REPORT_YEAR))
    corrected = {name: materialise(df) for name, df in corrected.items()}
    new = corrections.reports_from_totals(corrected, latest)
    batch.write_reports(new, f"{path}/reports")
    return corrections.changed_figures(corrections.reports_from_totals(totals, latest), new)


def update_customer_table(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who are new, have left or have changed in the next export; writes the customer table in its new state."""
    inputs = Inputs(spark, folder)
    new = cleaning.latest_customers(tables.read_table(spark, folder, "customer_versions_later")).where("customer_id is not null")
    new = landing.write_table(new, work_path(spark, "customers"))
    return audits.customer_changes(inputs.latest.where("customer_id is not null"), new)


# Generators ---------------------------------------------------------------------------

def generate_products(spark: SparkSession, folder: str) -> DataFrame:
    """As many generated products as the product table holds."""
    inputs = Inputs(spark, folder)
    return generate.generate_products(spark, n=inputs.products.count())


def _customer_count(inputs: Inputs) -> int:
    return inputs.versions.select(F.count_distinct("customer_id")).first()[0]


def generate_customers(spark: SparkSession, folder: str) -> DataFrame:
    """As many generated customers as the customer export has ids."""
    return generate.generate_customers(spark, n=_customer_count(Inputs(spark, folder)))


def generate_orders(spark: SparkSession, folder: str) -> DataFrame:
    """As many generated clean orders as the order feed has rows."""
    inputs = Inputs(spark, folder)
    return generate.generate_orders(spark, n=inputs.orders.count(), customers=_customer_count(inputs),
                                    products=inputs.products.count())


def dirty_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Generated orders (sized like the feed) with the known defects injected."""
    inputs = Inputs(spark, folder)
    customers = _customer_count(inputs)
    orders = generate.generate_orders(spark, n=inputs.orders.count(), customers=customers,
                                      products=inputs.products.count())
    return generate.inject_defects(orders, customers=customers)


def generate_dirty_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write generated products, customers and dirty orders as headed CSV; return what was written."""
    inputs = Inputs(spark, folder)
    customers = _customer_count(inputs)
    n_products = inputs.products.count()
    out = work_path(spark, "generated")
    frames = {
        "products": generate.generate_products(spark, n=n_products),
        "customers": generate.generate_customers(spark, n=customers),
        "orders": generate.inject_defects(
            generate.generate_orders(spark, n=inputs.orders.count(), customers=customers, products=n_products),
            customers=customers),
    }
    written = None
    for name, frame in frames.items():
        csv_io.write_csv(frame, f"{out}/{name}")
        back = csv_io.read_csv(spark, f"{out}/{name}", frame.schema)
        row = back.select(F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"),
                          F.lit(f"{out}/{name}").alias("path"))
        written = row if written is None else written.unionByName(row)
    return written
