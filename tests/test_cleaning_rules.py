"""The four cleaning rules, their order, and the current-customer choice, on hand-built rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from orderwash.plans import cleaning
from tests.builders import customers, order, orders, products

INF = float("inf")


def _ids(df, col="order_id"):
    return sorted(r[0] for r in df.select(col).collect())


def test_amount_rule_keeps_only_present_finite_positive(spark):
    rows = [order(i, amount=a) for i, a in enumerate([None, -1.0, 0.0, math.nan, INF, -INF, 0.01], 1)]
    df = orders(spark, rows)
    assert _ids(cleaning.valid_amounts(df)) == [7]
    assert _ids(cleaning.bad_amounts(df)) == [1, 2, 3, 4, 5, 6]


def test_time_rule_is_strict(spark):
    # Made-up time strings, malformed on purpose.
    texts = ["not-a-date", "2025-02-30 00:00:00", "2025-01-05", "2025-1-5 1:2:3", "2025-01-05T01:02:03",
             " 2025-01-05 01:02:03", "2025-01-05 01:02:03 ", "2025-01-05 01:02:03.500", "05/01/2025 01:02:03",
             None, "2024-02-29 23:59:59"]
    df = orders(spark, [order(i, ts=t) for i, t in enumerate(texts, 1)])
    parsed = cleaning.parse_timestamps(df).collect()
    assert [r.order_id for r in parsed] == [11]
    assert parsed[0].ts == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert _ids(cleaning.bad_timestamps(df)) == list(range(1, 11))


def test_latest_customer_uses_parsed_day_then_tie_breaks(spark):
    versions = customers(spark, [
        (1, "A", "NP", None), (1, "B", "NP", "junk"), (1, "C", "NP", "2021-01-01"), (1, "D", "NP", "2024-01-01"),
        (2, "Zed", "US", "2022-05-05"), (2, "Amy", "US", "2022-05-05"), (2, "Amy", "US", "2022-05-05"),
        (3, "X", "IN", "2023-02-30"), (3, "Y", "IN", None),
        (None, "Nia", "GB", "2020-01-01"), (None, "Noor", "GB", "2021-01-01"),
    ])
    got = {r.customer_id: (r.name, r.signup_date) for r in cleaning.latest_customers(versions).collect()}
    assert got == {1: ("D", "2024-01-01"), 2: ("Amy", "2022-05-05"), 3: ("X", "2023-02-30"),
                   None: ("Noor", "2021-01-01")}


def test_dedup_survivor_is_earliest_load_then_smallest_values(spark):
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    rows = [
        order(1, amount=-5.0, loaded_at=early), order(1, amount=10.0, loaded_at=late),
        order(2, customer_id=9, loaded_at=early), order(2, customer_id=None, loaded_at=early),
        order(None, amount=3.0), order(None, amount=2.0), order(None, amount=None),
    ]
    got = {r.order_id: r for r in cleaning.dedup_orders(orders(spark, rows)).collect()}
    assert got[1].amount == -5.0
    assert got[2].customer_id == 9
    assert got[None].amount == 2.0
    assert len(got) == 3


def test_dedup_ignores_partitioning_and_is_idempotent(spark):
    base = dt.datetime(2025, 1, 1)
    rows = [order(i % 7, customer_id=i % 3, amount=float(i % 5), loaded_at=base + dt.timedelta(hours=i % 4))
            for i in range(200)]
    df = orders(spark, rows)
    one = sorted(map(tuple, cleaning.dedup_orders(df.repartition(1)).collect()))
    many = sorted(map(tuple, cleaning.dedup_orders(df.repartition(7, "amount")).collect()))
    again = sorted(map(tuple, cleaning.dedup_orders(cleaning.dedup_orders(df)).collect()))
    assert one == many == again


def test_rules_run_in_order_and_count_once(spark):
    versions = customers(spark, [(1, "A", "NP", "2020-01-01"), (None, "B", "NP", "2020-01-01")])
    rows = [
        order(1, customer_id=99, amount=-1.0, ts="bad"),   # all three defects: counted as a bad amount
        order(2, customer_id=99, ts="bad"),                 # bad time and orphan: a bad time
        order(3, customer_id=None),                         # null customer never matches: an orphan
        order(4),                                           # clean
        order(4, amount=-1.0, loaded_at=dt.datetime(2026, 1, 1)),  # later copy: a duplicate
    ]
    o = orders(spark, rows)
    latest = cleaning.latest_customers(versions)
    staged = cleaning.stage_orders(o, latest)
    ledger = cleaning.quality_ledger(o, staged, versions, latest, products(spark, [(1, "books", 5.0)])).first()
    assert ledger.orders_start == 5 and ledger.duplicates_removed == 1
    assert ledger.bad_amount_removed == 1 and ledger.bad_timestamp_removed == 1
    assert ledger.orphans_set_aside == 1 and ledger.clean_rows_remaining == 1
    assert ledger.customers_start == 2 and ledger.clean_customers_count == 2
    assert _ids(cleaning.clean_orders(o, latest)) == [4]
    assert _ids(cleaning.orphan_orders(o, latest)) == [3]
    rec = cleaning.reconciliation(ledger_df(spark, o, versions), cleaning.clean_orders(o, latest),
                                  cleaning.orphan_orders(o, latest)).first()
    assert rec.accounting_ok and rec.split_ok


def ledger_df(spark, o, versions):
    latest = cleaning.latest_customers(versions)
    return cleaning.quality_ledger(o, cleaning.stage_orders(o, latest), versions, latest,
                                   products(spark, [(1, "books", 5.0)]))


def test_empty_inputs_give_zero_ledger_and_reconcile(spark):
    o = orders(spark, [])
    versions = customers(spark, [])
    latest = cleaning.latest_customers(versions)
    ledger = ledger_df(spark, o, versions)
    values = ledger.first().asDict()
    assert values.pop("products_start") == 1
    assert set(values.values()) == {0}
    rec = cleaning.reconciliation(ledger, cleaning.clean_orders(o, latest), cleaning.orphan_orders(o, latest))
    row = rec.first()
    assert row.accounting_ok and row.split_ok and row.clean_counted == 0


def test_reconciliation_fails_the_job_on_a_mismatch(spark):
    o = orders(spark, [order(1), order(2)])
    versions = customers(spark, [(1, "A", "NP", "2020-01-01")])
    latest = cleaning.latest_customers(versions)
    wrong_clean = cleaning.clean_orders(o, latest).union(cleaning.clean_orders(o, latest))
    with pytest.raises(RuntimeError, match="reconciliation failed"):
        cleaning.reconciliation(ledger_df(spark, o, versions), wrong_clean, cleaning.orphan_orders(o, latest)).count()


def test_clean_orders_form_and_utc_time(spark):
    versions = customers(spark, [(1, "A", "NP", "2020-01-01")])
    o = orders(spark, [order(5, country=" np", ts="2025-03-01 23:30:00")])
    row = cleaning.clean_orders(o, cleaning.latest_customers(versions)).collect()[0]
    assert row.asDict() == {"customer_id": 1, "order_id": 5, "product_id": 1, "amount": 10.0, "country": " np",
                            "ts": dt.datetime(2025, 3, 1, 23, 30, 0)}
    assert row.__fields__ == cleaning.CLEAN_COLUMNS


def test_matched_orders_never_multiplies(spark):
    versions = customers(spark, [(1, "A", "NP", "2020-01-01"), (1, "Ann", "NP", "2021-01-01")])
    from orderwash.operators.joins import matched

    o = orders(spark, [order(1), order(1), order(2, customer_id=None), order(3, customer_id=7)])
    got = matched(o, versions, "customer_id")
    assert got.columns == o.columns
    assert _ids(got) == [1, 1]


def test_customer_projection_renames_country(spark):
    versions = customers(spark, [(1, "A", "NP", "2020-01-01"), (None, "B", "US", None)])
    got = cleaning.customer_projection(cleaning.latest_customers(versions))
    assert got.columns == ["customer_id", "name", "customer_country", "signup_date"]
    assert got.count() == 2
    assert got.filter(F.col("customer_country") == "US").count() == 1


def test_cleaning_is_idempotent_on_real_tables(spark, small_folder):
    from orderwash.plans import jobs

    inputs = jobs.Inputs(spark, small_folder)
    clean = inputs.clean
    again_in = clean.select("order_id", "customer_id", "product_id", "amount",
                            F.date_format("ts", "yyyy-MM-dd HH:mm:ss").alias("ts"), "country",
                            F.lit(dt.datetime(2025, 1, 1)).alias("loaded_at"))
    again = cleaning.clean_orders(again_in, inputs.latest)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, clean.collect()), key=str)


def test_strict_parsing_holds_under_the_lenient_parser_policy(spark):
    from orderwash.functions.columns import strict_date, strict_timestamp
    from orderwash.session import conf_scope

    df = spark.createDataFrame([("2025-02-30 00:00:00", "2025-02-30"), ("2025-02-28 10:11:12", "2025-02-28")],
                               "ts string, day string")
    with conf_scope(spark, {"spark.sql.legacy.timeParserPolicy": "LEGACY"}):
        rows = df.select(strict_timestamp("ts").alias("t"), strict_date("day").alias("d")).collect()
    assert rows[0].t is None and rows[0].d is None
    assert rows[1].t == dt.datetime(2025, 2, 28, 10, 11, 12) and rows[1].d == dt.date(2025, 2, 28)


def test_order_times_are_exact_in_a_zone_that_skips_hours(spark):
    """Made-up times: a line break after the time, an hour that the clock skips, and a day that doesn't exist."""
    from orderwash.functions.columns import strict_timestamp
    from orderwash.session import conf_scope

    texts = ["2024-03-10 01:30:00", "2024-03-10 01:30:00\n", "2024-03-10 02:30:00", "2024-02-30 00:00:00", "2024-03-10 03:30:00"]
    df = spark.createDataFrame([(t,) for t in texts], "ts string")
    with conf_scope(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        parsed = df.where(strict_timestamp("ts").isNotNull())
        assert sorted(r.ts for r in parsed.collect()) == [texts[0], texts[4]]
        assert "gettimestamp" not in parsed._jdf.queryExecution().optimizedPlan().toString()
