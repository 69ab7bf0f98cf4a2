"""Reports on hand-built clean orders: money, ties, countries, years and bands."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderwash.plans import bands, reports, segments
from orderwash.plans.cleaning import latest_customers
from orderwash.sources.tables import CLEAN_ORDERS_SCHEMA
from tests.builders import customers, products


def clean(spark, rows):
    """Rows of (customer_id, order_id, product_id, amount, country, ts-text)."""
    data = [(c, o, p, a, k, dt.datetime.fromisoformat(t)) for c, o, p, a, k, t in rows]
    return spark.createDataFrame(data, CLEAN_ORDERS_SCHEMA)


T = "2025-01-05 01:02:03"


def test_money_is_exact_and_half_up(spark):
    df = clean(spark, [(1, 1, 1, 1.00, "US", T), (1, 2, 1, 1.01, "US", T), (2, 3, 1, 0.1, "NP", T),
                       (2, 4, 1, 0.2, "NP", T)])
    got = {r.country: (r.revenue, r.orders) for r in reports.revenue_by_country(df).collect()}
    assert got == {"US": (Decimal("2.01"), 2), "NP": (Decimal("0.30"), 2)}
    versions = customers(spark, [(1, "A", "US", "2020-05-05"), (2, "B", "US", "2021-05-05")])
    aov = {r.signup_year: r.avg_order_value for r in reports.aov_by_signup_year(df, latest_customers(versions))
           .collect()}
    assert aov == {2020: 1.01, 2021: 0.15}


def test_revenue_order_and_exact_country_groups(spark):
    df = clean(spark, [(1, 1, 1, 5.0, "NP", T), (1, 2, 1, 5.0, "np", T), (1, 3, 1, 5.0, " NP", T),
                       (1, 4, 1, 9.0, None, T), (1, 5, 1, 5.0, "AU", T)])
    rows = [(r.country, r.revenue) for r in reports.revenue_by_country(df).collect()]
    assert rows == [(None, Decimal("9.00")), (" NP", Decimal("5.00")), ("AU", Decimal("5.00")),
                    ("NP", Decimal("5.00")), ("np", Decimal("5.00"))]
    sql = [(r.country, r.revenue, r.orders) for r in reports.revenue_by_country_sql(spark, df).collect()]
    assert sql == [(c, float(v), 1) for c, v in rows]
    assert reports.api_sql_parity(reports.revenue_by_country(df), reports.revenue_by_country_sql(spark, df)) \
        .count() == 0


def test_order_country_and_customer_country_differ(spark):
    df = clean(spark, [(1, 1, 1, 10.0, "US", T)])
    latest = latest_customers(customers(spark, [(1, "A", "NP", "2020-01-01")]))
    assert [r.country for r in reports.revenue_by_country(df).collect()] == ["US"]
    assert [r.customer_country for r in reports.revenue_by_customer_country(df, latest).collect()] == ["NP"]


def test_unknown_product_kept_by_country_dropped_by_category(spark):
    df = clean(spark, [(1, 1, 1, 10.0, "US", T), (1, 2, 99, 7.5, "US", T)])
    prods = products(spark, [(1, "books", 5.0)])
    assert reports.revenue_by_country(df).first().revenue == Decimal("17.50")
    assert [tuple(r) for r in reports.revenue_by_category(df, prods).collect()] == [("books", Decimal("10.00"))]
    assert [tuple(r) for r in reports.unknown_product_orders(df, prods).collect()] == [(99, 1, Decimal("7.50"))]


def test_ties_break_by_id_and_category(spark):
    rows = [(c, c, 1, 10.0 if c <= 11 else 5.0, "US", T) for c in range(1, 13)]
    df = clean(spark, rows)
    versions = customers(spark, [(c, f"n{c}", "US", "2020-01-01") for c in range(1, 13)])
    top = [r.customer_id for r in reports.top_customers(df, latest_customers(versions)).collect()]
    assert top == list(range(1, 11))
    pairs = clean(spark, [(1, 1, 1, 10.0, "US", T), (1, 2, 2, 10.0, "US", T), (1, 3, 1, 1.0, None, T)])
    prods = products(spark, [(1, "toys", 1.0), (2, "books", 1.0)])
    best = [tuple(r) for r in reports.best_category_per_country(pairs, prods).collect()]
    assert best == [("US", "books", Decimal("10.00")), (None, "toys", Decimal("1.00"))]


def test_monthly_revenue_keeps_years_apart(spark):
    df = clean(spark, [(1, 1, 1, 10.0, "US", "2025-01-10 00:00:00"), (1, 2, 1, 20.0, "US", "2026-01-10 00:00:00"),
                       (1, 3, 1, 30.0, "US", "2024-12-31 23:59:59"), (1, 4, 1, 5.0, "US", "2025-12-31 23:59:59")])
    assert [tuple(r) for r in reports.monthly_revenue(df, 2025).collect()] == [
        (1, Decimal("10.00")), (12, Decimal("5.00"))]
    prods = products(spark, [(1, "books", 1.0)])
    recent = reports.recent_orders_with_category(df, prods, "2025-01-01 00:00:00")
    by_month = {r.month: r["count"] for r in reports.count_by_month(recent).collect()}
    assert by_month == {1: 2, 12: 1}


def test_top_customers_per_country_ranks_without_gaps(spark):
    rows = [(c, c, 1, float(10 - c), "US", T) for c in range(1, 6)]
    df = clean(spark, rows)
    versions = customers(spark, [(c, f"n{c}", "NP" if c < 5 else None, "2020-01-01") for c in range(1, 6)])
    summary = reports.customer_order_summary(df, latest_customers(versions))
    got = [(r.customer_country, r.rank, r.customer_id) for r in
           reports.top_customers_per_country(summary, 3).orderBy("customer_country", "rank").collect()]
    assert got == [(None, 1, 5), ("NP", 1, 1), ("NP", 2, 2), ("NP", 3, 3)]


def test_size_bands_agree_on_edges(spark):
    amounts = [50.0, 50.01, 200.0, 200.01, None, math.nan, 0.5]
    df = clean(spark, [(1, i, 1, a, "US", T) for i, a in enumerate(amounts)])
    want = [(None, 2), ("large", 1), ("medium", 2), ("small", 2)]
    assert [tuple(r) for r in bands.size_band_counts(df).collect()] == want
    assert [tuple(r) for r in bands.size_band_counts(df, impl="udf").collect()] == want
    assert bands.size_band_parity(bands.size_band_counts(df), bands.size_band_counts(df, impl="udf")).count() == 0


def test_size_band_parity_fails_on_disagreement(spark):
    df = clean(spark, [(1, 1, 1, 10.0, "US", T)])
    other = clean(spark, [(1, 1, 1, 100.0, "US", T)])
    with pytest.raises(RuntimeError, match="disagree"):
        bands.size_band_parity(bands.size_band_counts(df), bands.size_band_counts(other, impl="udf")).count()
    loose = bands.size_band_parity(bands.size_band_counts(df), bands.size_band_counts(other), strict=False)
    assert sorted(r.side for r in loose.collect()) == ["builtin_only", "udf_only"]


def test_cohorts_and_daily_on_time(spark):
    df = clean(spark, [(1, 1, 1, 10.0, "US", "2024-03-01 10:00:00"), (1, 2, 1, 5.0, "US", "2025-03-01 10:00:00"),
                       (2, 3, 1, 1.0, "US", "2025-03-01 10:00:00")])
    versions = customers(spark, [(1, "A", "US", "2020-05-05"), (2, "B", "US", "junk")])
    got = {(r.signup_year, r.order_year): (r.customers, r.orders, r.revenue)
           for r in reports.cohort_revenue(df, latest_customers(versions)).collect()}
    assert got == {(2020, 2024): (1, 1, Decimal("10.00")), (2020, 2025): (1, 1, Decimal("5.00")),
                   (None, 2025): (1, 1, Decimal("1.00"))}


def test_sketches_are_close(spark):
    from orderwash.plans import sketches

    rows = [(i % 300, i, 1, float(i % 1000) + 1, "NP" if i % 10 else "US", T) for i in range(20_000)]
    df = clean(spark, rows)
    est = {r.country: r for r in sketches.approx_distinct_customers_by_country(df).collect()}
    exact = {r.country: r[1] for r in df.groupBy("country").agg(F.count_distinct("customer_id")).collect()}
    for country, row in est.items():
        assert abs(row.distinct_customers - exact[country]) <= 0.05 * exact[country]
    q = {r.country: r for r in sketches.approx_amount_quantiles(df).collect()}
    for country, row in q.items():
        amounts = sorted(r.amount for r in df.filter(F.col("country") == country).select("amount").collect())
        for target, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert value in amounts
            below = sum(a < value for a in amounts) / len(amounts)
            at_or_below = sum(a <= value for a in amounts) / len(amounts)
            assert below <= target + 0.01 and at_or_below >= target - 0.01
    heavy = clean(spark, [(1 if i < 300 else i, i, 1, 1.0, "US", T) for i in range(1000)])
    assert [r.customer_id for r in sketches.heavy_hitter_customers(heavy, 0.01).collect()] == [1]


def test_money_half_up_agrees_with_sql(spark):
    import duckdb

    from orderwash.functions.columns import money
    from orderwash.plans.oracle import _cents

    values = [1.005, 0.125, 2.675, 98.7, 0.01, 12345678.91, 1e-5]
    got = [r[0] for r in spark.createDataFrame([(v,) for v in values], "amount double")
           .select(money("amount")).collect()]
    want = [r[0] for r in duckdb.sql(
        "SELECT " + _cents("amount") + " FROM (SELECT unnest(" + str(values) + "::DOUBLE[]) AS amount)").fetchall()]
    assert got == want == [Decimal("1.01"), Decimal("0.13"), Decimal("2.68"), Decimal("98.70"), Decimal("0.01"),
                           Decimal("12345678.91"), Decimal("0.00")]


def test_pairs_of_a_large_basket(spark):
    """A made-up wholesale basket of 150 products and two small ones."""
    day = dt.datetime(2025, 1, 5)
    rows = [(1, i, i, 1.0, "US", day) for i in range(150)] + [(2, 200, 3, 1.0, "US", day), (2, 201, 149, 1.0, "US", day), (3, 202, 4, 1.0, "US", day)]
    orders = spark.createDataFrame(rows, CLEAN_ORDERS_SCHEMA)
    got = {(r.product_a, r.product_b): r.baskets for r in segments.products_bought_together(orders, orders.select("customer_id")).collect()}
    assert got == {(a, b): 1 + ((a, b) == (3, 149)) for a in range(150) for b in range(a + 1, 150)}


def test_cube_counts_each_customer_once_and_keeps_customers_out_of_its_levels(spark):
    rows = [(1, 1, 1, 1.5, "US", "2025-01-05"), (1, 2, 2, 2.0, "US", "2025-02-05"), (1, 3, 1, 4.0, None, "2025-01-06"), (2, 4, 1, 8.0, None, "2025-02-07"),
            (2, 5, 1, 16.0, None, "2025-02-08"), (None, 6, 2, 32.0, "NP", "2025-01-01"), (3, 7, 9, 64.0, "NP", "2025-01-01")]
    clean = spark.createDataFrame(rows, "customer_id long, order_id long, product_id long, amount double, country string, ts string").withColumn(
        "ts", F.col("ts").cast("timestamp"))
    cube = reports.sales_cube(clean, products(spark, [(1, "books", 1.0), (2, "toys", 1.0)]))
    cells = {}
    for customer, _, product, amount, country, day in rows[:-1]:
        full = (country, {1: "books", 2: "toys"}[product], f"{day[:7]}-01")
        for level in itertools.product((True, False), repeat=3):
            cells.setdefault((*level, *[x if by else None for by, x in zip(level, full)]), []).append((customer, amount))
    assert {(*r[:5], r.month and str(r.month)): (r.orders, r.customers, float(r.revenue)) for r in cube.collect()} == {
        k: (len(v), len({c for c, _ in v}), sum(a for _, a in v)) for k, v in cells.items()}
    # Every row of an expansion is held once for each level, which only the few cells may be.
    plan = cube._jdf.queryExecution().optimizedPlan().toString().splitlines()
    expanded = [line for line in plan if "Expand" in line]
    assert expanded and not any("customer_id" in line for line in expanded)
