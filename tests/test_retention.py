"""Sketches, change points and customer histories against exact answers."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np

from orderwash.plans import jobs, retention, shifts
from tests import builders


def test_active_customers_are_close_to_exact(spark, small_folder):
    orders = [(r.ts.date(), r.customer_id) for r in jobs.clean_orders(spark, small_folder).select("ts", "customer_id").collect()]
    got = {r.order_date: r for r in jobs.active_customers_by_day(spark, small_folder).collect()}
    assert set(got) == {day for day, _ in orders}
    for day, row in got.items():
        for length in (1, 7, 28):
            exact = len({c for d, c in orders if 0 <= (day - d).days < length})
            assert abs(row[f"customers_{length}d"] - exact) <= 0.05 * exact


def test_stored_sketches_answer_any_range(spark):
    rows = [(n % 50, dt.datetime(2025, 1, 1 + n % 20)) for n in range(400)]
    sketches = retention.daily_customer_sketches(spark.createDataFrame(rows, "customer_id long, ts timestamp"))
    exact = len({c for c, ts in rows if 3 <= ts.day <= 4})
    assert round(retention.distinct_customers(sketches, "2025-01-03", "2025-01-04").first()[0]) == exact
    assert retention.distinct_customers(sketches, "2024-01-01", "2024-02-01").first()[0] == 0


def _by_trying_all(values, shortest):
    price = np.mean(np.diff(values) ** 2) * np.log(len(values))
    places = range(shortest, len(values) - shortest + 1)
    ways = []
    for many in range(4):
        for cuts in combinations(places, many):
            ends = [0, *cuts, len(values)]
            if all(b - a >= shortest for a, b in zip(ends, ends[1:])):
                parts = [values[a:b] for a, b in zip(ends, ends[1:])]
                ways.append((round(sum(((p - p.mean()) ** 2).sum() for p in parts) + many * price, 6), many, [0, *cuts]))
    return min(ways)[2]


def test_periods_are_the_best_ones():
    draw = np.random.default_rng(2)
    for n in range(25):
        values = np.round(draw.normal(0, 3, 16) + np.repeat(draw.integers(0, 20, 4), 4), 1)
        assert shifts.steady_periods(values, 4) == _by_trying_all(values, 4)
    assert shifts.steady_periods(np.full(400, 0.1), 28) == [0]
    assert shifts.steady_periods(np.repeat([0.1, 7.0], 30), 28) == [0, 30]
    assert shifts.steady_periods(np.repeat([0.0, 9.0], 20), 28) == [0]


def test_shifts_of_categories_and_products(spark):
    start = dt.datetime(2025, 1, 1, 5)
    clean = spark.createDataFrame(
        [(1, n, 1, 10.0 if n < 40 else 30.0, "US", start + dt.timedelta(days=n)) for n in range(80)]
        + [(1, 100, 2, 5.0, "US", start), (1, 101, 9, 5.0, "US", start)],
        "customer_id long, order_id long, product_id long, amount double, country string, ts timestamp")
    products = builders.products(spark, [(1, "toys", 1.0), (2, "books", 1.0)])
    got = {(r.category, r.product_id, r.first_date.isoformat()): (r.dates, r.daily_revenue) for r in shifts.lasting_revenue_shifts(clean, products).collect()}
    assert got[("toys", None, "2025-01-01")] == got[("toys", 1, "2025-01-01")] == (40, 10.0)
    assert got[("toys", 1, "2025-02-10")] == (40, 30.0)
    assert sum(dates for (category, product, _), (dates, _) in got.items() if category == "books" and product == 2) == 80
    assert shifts.lasting_revenue_shifts(clean.limit(0), products).count() == 0
