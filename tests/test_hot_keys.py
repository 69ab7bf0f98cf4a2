"""Cleaning stays exact when one key holds a third of all rows."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from orderwash.plans import cleaning, oracle, reports
from orderwash.sources.tables import CUSTOMER_VERSIONS_SCHEMA, ORDER_ROWS_SCHEMA
from tests.compare import diff, spark_rows


def _hot_feed(spark, n=30_000):
    """Made-up feed: a third of rows have a null order id, a third belong to customer 1."""
    i = F.col("id")
    return spark.range(n, numPartitions=6).select(
        F.when(i % 3 == 0, F.lit(None)).otherwise(i % 5000).cast("bigint").alias("order_id"),
        F.when(i % 3 == 1, F.lit(1)).otherwise(i % 97 + 2).cast("bigint").alias("customer_id"),
        (i % 11).alias("product_id"),
        F.when(i % 13 == 0, F.lit(-1.0)).otherwise((i % 500) / 4 + 0.25).alias("amount"),
        F.when(i % 17 == 0, F.lit("bad")).otherwise(
            F.date_format(F.timestamp_seconds(F.lit(1_700_000_000) + i * 37), "yyyy-MM-dd HH:mm:ss")).alias("ts"),
        F.when(i % 4 == 0, F.lit("NP")).otherwise(F.lit("US")).alias("country"),
        F.timestamp_seconds(F.lit(1_700_000_000) + (i * 7919) % 100_000).alias("loaded_at"),
    ).select([F.col(f.name).cast(f.dataType) for f in ORDER_ROWS_SCHEMA.fields])


def test_hot_keys_match_sql_and_ignore_partitioning(spark):
    feed = _hot_feed(spark)
    versions = spark.createDataFrame([(c, f"c{c}", "NP", "2020-01-01") for c in range(1, 60)],
                                     CUSTOMER_VERSIONS_SCHEMA)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("order_rows", feed.toPandas())
    con.register("customer_versions", versions.toPandas())
    con.execute("CREATE TABLE products AS SELECT 1::BIGINT AS product_id, 'x' AS category, 1.0 AS unit_price")
    latest = cleaning.latest_customers(versions)
    for layout in (feed, feed.repartition(13, "customer_id"), feed.coalesce(1)):
        clean = cleaning.clean_orders(layout, latest)
        assert diff(spark_rows(clean), con.execute(oracle.CLEAN_ORDERS_SQL).fetchall()) is None
        assert diff(spark_rows(reports.revenue_by_country(clean)),
                    con.execute(oracle.REVENUE_BY_COUNTRY_SQL).fetchall()) is None
    assert clean.filter(F.col("customer_id") == 1).count() > 0
