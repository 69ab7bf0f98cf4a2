"""Generated data: sizes, distributions, defect rates and independence from partitioning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from orderwash.sources import generate


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_products_are_exact_and_partition_free(spark):
    one = generate.generate_products(spark, 500, seed=7, partitions=1)
    many = generate.generate_products(spark, 500, seed=7, partitions=13)
    assert _rows(one) == _rows(many)
    assert [r[0] for r in one.select("product_id").orderBy("product_id").collect()] == list(range(1, 501))
    big = generate.generate_products(spark, 200_000, seed=42)
    stats = big.agg(F.avg("unit_price"), F.min("unit_price"), F.max("unit_price")).first()
    assert abs(stats[0] - 250.5) <= 0.01 * 250.5 and stats[1] >= 1 and stats[2] <= 500
    shares = {r.category: r["count"] / 200_000 for r in big.groupBy("category").count().collect()}
    assert set(shares) == set(generate.CATEGORIES)
    assert all(abs(s - 1 / 8) <= 0.01 for s in shares.values())
    assert big.filter(F.round("unit_price", 2) != F.col("unit_price")).count() == 0


def test_customers_have_exactly_three_percent_second_versions(spark):
    n = 100_000
    df = generate.generate_customers(spark, n, seed=3)
    assert df.count() == n + math.floor(0.03 * n)
    per_id = df.groupBy("customer_id").agg(F.count(F.lit(1)).alias("v"), F.count_distinct("name", "country")
                                           .alias("nc"))
    assert per_id.count() == n and per_id.filter("v > 2 OR nc > 1").count() == 0
    shares = {r.country: r["count"] for r in df.groupBy("country").count().collect()}
    total = sum(shares.values())
    for country, weight in zip(generate.COUNTRIES, generate.COUNTRY_WEIGHTS):
        assert abs(shares[country] / total - weight / 100) <= 0.01
    assert df.filter(~F.col("signup_date").between("2020-01-01", "2025-06-30")).count() == 0
    assert _rows(generate.generate_customers(spark, 1000, 3, partitions=1)) == \
        _rows(generate.generate_customers(spark, 1000, 3, partitions=9))


def test_orders_and_defect_rates(spark):
    n = 1_000_000
    orders = generate.generate_orders(spark, n, seed=11)
    stats = orders.agg(F.avg("amount"), F.count_distinct("order_id"), F.min("ts"), F.max("ts")).first()
    assert abs(stats[0] - 81) <= 0.01 * 81 and stats[1] == n
    assert stats[2] >= "2023-01-01 00:00:00" and stats[3] <= "2026-06-30 00:00:00"
    shares = {r.country: r["count"] / n for r in orders.groupBy("country").count().collect()}
    for country, weight in zip(generate.COUNTRIES, generate.COUNTRY_WEIGHTS):
        assert abs(shares[country] - weight / 100) <= 0.005
    dirty = generate.inject_defects(orders, customers=10_000, seed=11)
    firsts = dirty.dropDuplicates(["order_id"])
    rates = firsts.agg(
        F.avg((F.col("customer_id") > 10_000).cast("int")).alias("orphan"),
        F.avg((F.col("amount") <= 0).cast("int")).alias("bad_amount"),
        F.avg(F.col("amount").isNull().cast("int")).alias("missing_amount"),
        F.avg((F.col("ts") == "not-a-date").cast("int")).alias("bad_ts"),
    ).first().asDict()
    rates["copy"] = (dirty.count() - n) / n
    for name, value in rates.items():
        assert abs(value - generate.DEFECT_RATES[name]) <= 0.1 * generate.DEFECT_RATES[name], name
    conflicting = dirty.groupBy("order_id").agg(F.count_distinct(F.to_json(F.struct("*"))).alias("v"))
    assert conflicting.filter("v > 1").count() == 0


def test_generated_rows_ignore_the_session_time_zone(spark):
    from orderwash.session import conf_scope

    utc = _rows(generate.generate_orders(spark, 2000, seed=5))
    with conf_scope(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        other = _rows(generate.generate_orders(spark, 2000, seed=5))
    assert utc == other
    assert all(len(r[4]) == 19 for r in utc)


def test_second_versions_are_a_random_three_percent(spark):
    for n in (0, 10, 99, 250_100):
        df = generate.generate_customers(spark, n=n)
        twice = [r.customer_id for r in df.groupBy("customer_id").count().filter("count = 2").orderBy("customer_id").collect()]
        assert len(twice) == int(0.03 * n) and df.count() == n + len(twice)
    assert len({b - a for a, b in zip(twice, twice[1:])}) > 50
