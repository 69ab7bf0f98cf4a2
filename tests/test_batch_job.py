"""The whole batch job: its written outputs equal the queries, and reruns replace them."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql.types import DecimalType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from orderwash.plans import batch, cleaning, jobs, reports
from orderwash.sources import csv_io, tables
from tests import builders
from tests.compare import diff, spark_rows

REPORT_SCHEMAS = {
    "revenue_by_country": reports.REVENUE_BY_COUNTRY_SCHEMA,
    "revenue_by_country_sql": StructType([StructField("country", StringType()), StructField("revenue", DoubleType()),
                                          StructField("orders", LongType())]),
    "top_customers": StructType([StructField("customer_id", LongType()), StructField("name", StringType()),
                                 StructField("revenue", DecimalType(18, 2))]),
    "revenue_by_category": StructType([StructField("category", StringType()),
                                       StructField("revenue", DecimalType(18, 2))]),
    "aov_by_signup_year": StructType([StructField("signup_year", IntegerType()),
                                      StructField("avg_order_value", DoubleType())]),
    "monthly_revenue": StructType([StructField("month", IntegerType()), StructField("revenue", DecimalType(18, 2))]),
    "best_category_per_country": StructType([StructField("country", StringType()),
                                             StructField("category", StringType()),
                                             StructField("revenue", DecimalType(18, 2))]),
}


def test_written_outputs_equal_the_queries_and_reruns_replace(spark, small_folder, scratch):
    inputs = jobs.Inputs(spark, small_folder)
    out = f"{scratch}/job"
    ledger = spark_rows(batch.clean_and_report(spark, inputs.orders, inputs.versions, inputs.products, out))
    assert ledger == spark_rows(jobs.quality_ledger(spark, small_folder))

    for name, schema in REPORT_SCHEMAS.items():
        files = glob.glob(f"{out}/reports/{name}/part-*.csv")
        assert len(files) == 1, name
        written = spark_rows(csv_io.read_csv(spark, f"{out}/reports/{name}", schema))
        assert written == spark_rows(getattr(jobs, name)(spark, small_folder)), name

    orphans = csv_io.read_csv(spark, f"{out}/orphan_orders", tables.CLEAN_ORDERS_SCHEMA)
    assert diff(spark_rows(orphans), spark_rows(cleaning.orphan_orders(inputs.orders, inputs.latest))) is None

    again = spark_rows(batch.clean_and_report(spark, inputs.orders, inputs.versions, inputs.products, out))
    assert again == ledger
    assert len(glob.glob(f"{out}/reports/revenue_by_country/part-*.csv")) == 1
    assert spark.read.parquet(f"{out}/staged_orders").count() == ledger[0][3]


def test_empty_tables_give_a_ledger_of_zeros_and_headed_reports(spark, scratch):
    empty = [spark.createDataFrame([], tables.SCHEMAS[n]) for n in ("order_rows", "customer_versions", "products")]
    ledger = batch.clean_and_report(spark, *empty, f"{scratch}/empty").collect()
    assert [set(row) for row in ledger] == [{0}]
    for name, schema in REPORT_SCHEMAS.items():
        (file,) = glob.glob(f"{scratch}/empty/reports/{name}/part-*.csv")
        assert open(file).read().strip() == ",".join(schema.fieldNames())


def test_generated_files_are_cleaned_from_end_to_end(spark, small_folder, scratch):
    paths = {row.table: row.path for row in jobs.generate_dirty_dataset(spark, small_folder).collect()}
    row = batch.clean_and_report_files(spark, paths["orders"], paths["customers"], paths["products"], f"{scratch}/files").first()
    orders = csv_io.read_csv(spark, paths["orders"], tables.ORDER_CSV_SCHEMA)
    once = orders.dropDuplicates(["order_id"])
    assert row.orders_start == orders.count() and row.orders_after_dedup == once.count()
    assert row.bad_amount_removed == once.filter("amount IS NULL OR amount <= 0").count()
    good = once.filter("amount > 0")
    assert row.bad_timestamp_removed == good.filter("ts = 'not-a-date'").count()
    customers = spark.range(1, row.clean_customers_count + 1).withColumnRenamed("id", "customer_id")
    assert row.clean_rows_remaining == good.filter("ts <> 'not-a-date'").join(customers, "customer_id").count()


def test_recovered_orphans_join_the_clean_orders_once(spark, scratch):
    """Made-up orders: 1 and 2 wait for their customers, of which only the first appears."""
    rows = spark.createDataFrame([(7, 1, 1, 2.0, "", None), (8, 2, 1, 3.0, None, None), (None, 3, 1, 4.0, "a\nb", None)],
                                 tables.CLEAN_ORDERS_SCHEMA)
    held, clean = f"{scratch}/held", f"{scratch}/clean"
    csv_io.write_quarantine(rows, held)
    rows.limit(0).write.parquet(clean)
    later = spark.createDataFrame([(7, "A", "NP", None), (7, "A", "US", None)], tables.CUSTOMER_VERSIONS_SCHEMA)
    assert [tuple(r)[:5] for r in batch.recover_orphans(spark, held, clean, later).collect()] == [(7, 1, 1, 2.0, "")]
    assert batch.recover_orphans(spark, held, clean, later).count() == 0
    assert [r.order_id for r in spark.read.parquet(clean).collect()] == [1]
    assert sorted(r.order_id for r in csv_io.read_csv(spark, held, tables.CLEAN_ORDERS_SCHEMA, line_breaks=True).collect()) == [2, 3]


def test_next_run_adds_landed_and_released_orders_once(spark, scratch):
    """Made-up orders: the feed holds 1 (clean), 2 (bad amount) and 3 (waits for customer 7); 9 still waits in the end."""
    fed = builders.orders(spark, [builders.order(1), builders.order(2, amount=-1.0), builders.order(3, customer_id=7), builders.order(4, customer_id=8)])
    landed = ["order_id,customer_id,product_id,amount,ts,country", "1,1,1,5,2025-02-01 00:00:00,US", "2,1,1,5,2025-02-01 00:00:00,US",
              "5,1,1,5,2025-02-01 00:00:00,US", "5,1,1,6,2025-02-01 00:00:00,US", "6,7,1,7,2025-02-01 00:00:00,US", "9,9,1,5,2025-02-01 00:00:00,US",
              "10,1,1,abc,2025-02-01 00:00:00,US", ",1,1,8,2025-02-01 00:00:00,US"]
    lines = spark.createDataFrame([("a.csv", i + 1, line) for i, line in enumerate(landed)], tables.SCHEMAS["order_csv_lines"])
    old = builders.customers(spark, [(1, "A", "US", "2024-01-01")])
    later = builders.customers(spark, [(7, "B", "US", "2025-01-01"), (7, "B", "US", None)])
    products = builders.products(spark, [(1, "toys", 5.0)])
    first, second, third = (f"{scratch}/{name}" for name in ("first", "second", "third"))
    batch.clean_and_report(spark, fed, old, products, first)

    def added(earlier, out):
        return {(r.order_id, r.amount, r.origin) for r in batch.add_landed_orders(spark, earlier, lines, later, products, out).collect()}

    want = {(3, 10.0, "recovered"), (5, 5.0, "landed"), (6, 7.0, "landed"), (None, 8.0, "landed")}
    assert added([first], second) == want
    assert added([first], second) == want  # repeated, as after a stop
    assert added([first, second], third) == set()
    for run in (second, third):
        waiting = csv_io.read_csv(spark, f"{run}/orphan_orders", tables.CLEAN_ORDERS_SCHEMA)
        assert sorted(r.order_id for r in waiting.collect()) == [4, 9]
        revenue = csv_io.read_csv(spark, f"{run}/reports/revenue_by_country", reports.REVENUE_BY_COUNTRY_SCHEMA).first()
        assert (float(revenue.revenue), revenue.orders) == (40.0, 5)
        assert spark.read.parquet(f"{run}/latest_customers").count() == 2
    with pytest.raises(ValueError):
        added([first, second], second)
