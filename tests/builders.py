"""Small hand-built tables in the raw input layouts."""

from __future__ import annotations

import datetime as dt

from orderwash.sources.tables import CUSTOMER_VERSIONS_SCHEMA, ORDER_ROWS_SCHEMA, PRODUCTS_SCHEMA

LOADED = dt.datetime(2025, 1, 1, 0, 0, 0)


def order(order_id, customer_id=1, product_id=1, amount=10.0, ts="2025-01-05 01:02:03", country="US",
          loaded_at=LOADED):
    return (order_id, customer_id, product_id, amount, ts, country, loaded_at)


def orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_ROWS_SCHEMA)


def customers(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_VERSIONS_SCHEMA)


def products(spark, rows):
    return spark.createDataFrame(rows, PRODUCTS_SCHEMA)
