"""Audits on hand-built rows: conflicts, defects, load days, on-time revenue and delays."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderwash.plans import audits, cleaning
from tests.builders import customers, order, orders

T = dt.datetime(2025, 3, 1, 12, 0, 0)
TS = "2025-03-01 12:00:00"


def _staged(spark, rows, versions=((1, "A", "US", "2020-01-01"),)):
    latest = cleaning.latest_customers(customers(spark, list(versions)))
    return cleaning.stage_orders(orders(spark, rows), latest)


def test_conflicts_treat_nulls_as_equal_and_ignore_load_time(spark):
    rows = [order(1, amount=None), order(1, amount=None, loaded_at=T), order(2), order(2, country="us"),
            order(3), order(None), order(None, amount=1.0)]
    got = {r.order_id: (r.copies, r.versions, r.conflicting)
           for r in audits.duplicate_order_conflicts(orders(spark, rows)).collect()}
    assert got == {1: (2, 1, False), 2: (2, 2, True)}


def test_multi_defect_orders_name_the_first_rule(spark):
    rows = [order(1, customer_id=9, amount=-1.0, ts="bad"), order(2, customer_id=9, ts="bad"),
            order(3, amount=0.0), order(4)]
    got = {r.order_id: (r.bad_amount, r.bad_ts, r.orphan, r.first_defect)
           for r in audits.multi_defect_orders(_staged(spark, rows)).collect()}
    assert got == {1: (True, True, True, "amount"), 2: (False, True, True, "timestamp")}


def test_on_time_deadline_is_end_of_the_seventh_day_after(spark):
    day = dt.datetime(2025, 3, 1)
    rows = [order(1, ts=TS, loaded_at=day + dt.timedelta(days=8) - dt.timedelta(seconds=1)),
            order(2, ts=TS, loaded_at=day + dt.timedelta(days=8)),
            order(3, ts="2025-03-02 00:00:00", loaded_at=day + dt.timedelta(days=30))]
    got = {r.order_date: (r.revenue, r.orders, r.late_orders)
           for r in audits.daily_revenue_on_time(_staged(spark, rows)).collect()}
    assert got == {dt.date(2025, 3, 1): (Decimal("10.00"), 1, 1), dt.date(2025, 3, 2): (Decimal("0.00"), 0, 1)}


def test_load_day_ledger_adds_up(spark):
    d1, d2 = dt.datetime(2025, 3, 1, 5), dt.datetime(2025, 3, 2, 5)
    rows = [order(1, loaded_at=d1), order(1, loaded_at=d2), order(2, amount=-1.0, loaded_at=d1),
            order(3, ts="x", loaded_at=d2), order(4, customer_id=8, loaded_at=d2)]
    o = orders(spark, rows)
    latest = cleaning.latest_customers(customers(spark, [(1, "A", "US", "2020-01-01")]))
    got = {r.load_date: tuple(r)[1:] for r in
           audits.quality_ledger_by_load_day(o, cleaning.stage_orders(o, latest)).collect()}
    assert got == {dt.date(2025, 3, 1): (2, 0, 1, 0, 0, 1), dt.date(2025, 3, 2): (3, 1, 0, 1, 1, 0)}


def test_delay_buckets(spark):
    rows = [order(1, ts=TS, loaded_at=T - dt.timedelta(hours=1)),
            order(2, ts=TS, loaded_at=T + dt.timedelta(days=1) - dt.timedelta(seconds=1)),
            order(3, ts=TS, loaded_at=T + dt.timedelta(days=1)),
            order(4, ts=TS, loaded_at=T + dt.timedelta(days=31)),
            order(5, ts=TS, loaded_at=T + dt.timedelta(days=20))]
    got = {r.delay_bucket: r.orders for r in audits.late_orders_by_delay(_staged(spark, rows)).collect()}
    assert got == {"under_1_day": 2, "1_to_7_days": 1, "7_to_31_days": 1, "over_31_days": 1}


def test_country_changes_and_version_audit(spark):
    versions = customers(spark, [(1, "A", "US", "2020-01-01"), (1, "A", "NP", "2021-01-01"), (2, "B", "US", None),
                                 (3, "C", "IN", "2020-01-01"), (3, "C", "IN", "2020-01-01")])
    latest = cleaning.latest_customers(versions)
    clean = cleaning.clean_orders(orders(spark, [order(10), order(11)]), latest)
    changes = [tuple(r) for r in audits.customer_country_changes(versions, latest, clean).collect()]
    assert changes == [(1, 2, 2, "NP", 2)]
    audit = {r.customer_id: tuple(r)[1:] for r in audits.customer_version_audit(versions, latest).collect()}
    assert audit == {1: (2, 2, 0, "2021-01-01"), 2: (1, 1, 1, None), 3: (2, 1, 0, "2020-01-01")}


def test_restated_revenue_splits_in_time_and_late(spark):
    day = dt.datetime(2025, 3, 1)
    rows = [order(1, ts=TS, amount=10.0, loaded_at=day + dt.timedelta(hours=23, minutes=59)),
            order(2, ts=TS, amount=5.5, loaded_at=day + dt.timedelta(days=1)),
            order(3, ts="2025-03-02 00:00:00", amount=1.0, loaded_at=day + dt.timedelta(days=9))]
    got = {r.order_date: tuple(r)[1:] for r in audits.restated_revenue(_staged(spark, rows)).collect()}
    assert got == {dt.date(2025, 3, 1): (Decimal("10.00"), Decimal("15.50"), Decimal("5.50"), 1),
                   dt.date(2025, 3, 2): (Decimal("0.00"), Decimal("1.00"), Decimal("1.00"), 1)}
