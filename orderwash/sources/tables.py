"""Declared schemas of the raw inputs and readers that never infer types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ORDER_ROWS_SCHEMA = StructType([
    StructField("order_id", LongType()),
    StructField("customer_id", LongType()),
    StructField("product_id", LongType()),
    StructField("amount", DoubleType()),
    StructField("ts", StringType()),
    StructField("country", StringType()),
    StructField("loaded_at", TimestampType()),
])

# The CSV order layout: the order feed without its load time.
ORDER_CSV_SCHEMA = StructType(ORDER_ROWS_SCHEMA.fields[:6])

CUSTOMER_VERSIONS_SCHEMA = StructType([
    StructField("customer_id", LongType()),
    StructField("name", StringType()),
    StructField("country", StringType()),
    StructField("signup_date", StringType()),
])

PRODUCTS_SCHEMA = StructType([
    StructField("product_id", LongType()),
    StructField("category", StringType()),
    StructField("unit_price", DoubleType()),
])

ORDER_CSV_LINES_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", StringType()),
])

# Clean and orphan orders share this form: the parsed time is last.
CLEAN_ORDERS_SCHEMA = StructType([
    StructField("customer_id", LongType()),
    StructField("order_id", LongType()),
    StructField("product_id", LongType()),
    StructField("amount", DoubleType()),
    StructField("country", StringType()),
    StructField("ts", TimestampType()),
])

SCHEMAS = {
    "order_rows": ORDER_ROWS_SCHEMA,
    "customer_versions": CUSTOMER_VERSIONS_SCHEMA,
    "customer_versions_later": CUSTOMER_VERSIONS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "order_csv_lines": ORDER_CSV_LINES_SCHEMA,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def order_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_rows")


def customer_versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "customer_versions")


def products(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "products")


def order_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_csv_lines")
