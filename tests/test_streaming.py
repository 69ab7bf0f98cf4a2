"""The streaming cleaner equals the batch job, survives restarts and replays batches idempotently."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderwash.plans import cleaning, reports
from orderwash.streaming import feed as stream
from tests.builders import customers, order, orders, products

START = dt.datetime(2025, 1, 1)


def _feed_rows():
    """Made-up arrivals: re-sends, a corrected copy, orphans, null ids and bad values, in load order."""
    at = [START + dt.timedelta(hours=h) for h in range(12)]
    return [
        [order(1, loaded_at=at[0]), order(2, customer_id=99, loaded_at=at[0]), order(None, amount=5.0, loaded_at=at[1]),
         order(3, amount=-1.0, loaded_at=at[1])],
        [order(1, loaded_at=at[2]), order(1, amount=77.0, loaded_at=at[3]), order(4, ts="bad", loaded_at=at[3]),
         order(None, amount=1.0, loaded_at=at[4]), order(5, country=None, loaded_at=at[4])],
        [order(3, amount=12.0, loaded_at=at[5]), order(6, customer_id=None, loaded_at=at[6]),
         order(7, amount=250.0, country="NP", loaded_at=at[7]), order(7, amount=250.0, country="NP", loaded_at=at[7])],
    ]


def _land(spark, folder, batches):
    for i, rows in enumerate(batches):
        orders(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i:04d}")


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stream_equals_batch_across_a_restart(spark, scratch):
    batches = _feed_rows()
    versions = customers(spark, [(1, "A", "US", "2020-01-01")])
    latest = cleaning.latest_customers(versions)
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    for part in (batches[:1], batches[1:]):
        offset = 0 if part is batches[:1] else 1
        for i, rows in enumerate(part):
            orders(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{landing}/part-{i + offset:04d}")
        query = stream.start_feed_cleaning(stream.read_feed(spark, f"{landing}/*"), latest, out, checkpoint)
        query.awaitTermination()

    everything = orders(spark, [r for rows in batches for r in rows])
    assert _rows(stream.streamed_clean_orders(spark, out)) == _rows(cleaning.clean_orders(everything, latest))
    assert _rows(stream.streamed_orphans(spark, out)) == _rows(cleaning.orphan_orders(everything, latest))
    assert _rows(stream.streamed_revenue_by_country(spark, out)) == \
        _rows(reports.revenue_by_country(cleaning.clean_orders(everything, latest)))
    prods = products(spark, [(1, "books", 1.0)])
    staged = cleaning.stage_orders(everything, latest)
    assert _rows(stream.streamed_quality_ledger(spark, out, versions, latest, prods)) == \
        _rows(cleaning.quality_ledger(everything, staged, versions, latest, prods))


def test_replaying_a_batch_changes_nothing(spark, scratch):
    """Forget that the last batch was committed, as after a crash, and run again."""
    batches = _feed_rows()
    latest = cleaning.latest_customers(customers(spark, [(1, "A", "US", "2020-01-01")]))
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    _land(spark, landing, batches)
    stream.start_feed_cleaning(stream.read_feed(spark, f"{landing}/*"), latest, out, checkpoint).awaitTermination()
    first = _rows(stream.streamed_clean_orders(spark, out)), _rows(stream.streamed_revenue_by_country(spark, out))
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
    stream.start_feed_cleaning(stream.read_feed(spark, f"{landing}/*"), latest, out, checkpoint).awaitTermination()
    again = _rows(stream.streamed_clean_orders(spark, out)), _rows(stream.streamed_revenue_by_country(spark, out))
    assert first == again
    ids = [r.order_id for r in stream.streamed_clean_orders(spark, out).collect()]
    assert len(ids) == len(set(ids))


def test_hourly_windows_drop_rows_behind_the_watermark(spark, scratch):
    at = START + dt.timedelta(days=30)
    batches = [
        [order(1, ts="2025-01-31 00:10:00", loaded_at=at), order(2, ts="2025-01-31 00:20:00", loaded_at=at)],
        [order(3, ts="2025-01-31 09:00:00", loaded_at=at)],
        [order(5, ts="2025-01-31 20:00:00", loaded_at=at)],
        [order(4, ts="2025-01-31 00:30:00", loaded_at=at)],
    ]
    _land(spark, f"{scratch}/landing", batches)
    query = (stream.hourly_revenue_watermarked(stream.read_feed(spark, f"{scratch}/landing/*"), "1 hour")
             .writeStream.outputMode("append").format("parquet").option("path", f"{scratch}/out")
             .option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    got = {r.window_start.hour: r.orders for r in spark.read.parquet(f"{scratch}/out").collect()}
    assert got[0] == 2
    assert sum(r.orders for r in spark.read.parquet(f"{scratch}/out").filter(F.hour("window_start") == 0)
               .collect()) == 2


def test_continuous_query_stopped_and_resumed(spark, scratch):
    batches = _feed_rows()
    versions = customers(spark, [(1, "A", "US", "2020-01-01")])
    landing, out, checkpoint = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/checkpoint"
    _land(spark, landing, batches[:2])
    query = stream.clean_feed(spark, f"{landing}/*", versions, out, checkpoint, available_now=False)
    query.processAllAvailable()
    query.stop()
    for i, rows in enumerate(batches[2:], start=2):
        orders(spark, rows).coalesce(1).write.mode("overwrite").parquet(f"{landing}/part-{i:04d}")
    stream.clean_feed(spark, f"{landing}/*", versions, out, checkpoint).awaitTermination()
    latest = cleaning.latest_customers(versions)
    everything = orders(spark, [r for rows in batches for r in rows])
    assert _rows(stream.streamed_clean_orders(spark, out)) == _rows(cleaning.clean_orders(everything, latest))


@pytest.mark.parametrize("late_time", [1_700_000_000, 1_600_000_000])
def test_orders_in_files_of_equal_or_older_time_are_kept(spark, scratch, late_time):
    rows = [(i, 1, 1, 5.0, f"2024-01-0{i} 00:00:00", "NP") for i in range(1, 5)]
    orders = (spark.createDataFrame(rows, "order_id long, customer_id long, product_id long, amount double, ts string, country string")
              .withColumn("loaded_at", F.lit("2024-02-01").cast("timestamp")))
    customers = spark.createDataFrame([(1, "x", "NP", "2023-01-01")], "customer_id long, name string, country string, signup_date string")
    for part, when in ((1, 1_700_000_000), (2, late_time)):
        orders.where(f"order_id % 2 = {part - 1}").coalesce(1).write.parquet(f"{scratch}/in/{3 - part}")
        for path in Path(scratch, "in", str(3 - part)).glob("*.parquet"):
            os.utime(path, (when, when))
        stream.clean_feed(spark, f"{scratch}/in/*", customers, f"{scratch}/out", f"{scratch}/check").awaitTermination()
    assert {r.order_id for r in stream.streamed_clean_orders(spark, f"{scratch}/out").collect()} == {1, 2, 3, 4}


def _forget_last_commit(checkpoint):
    last = max(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        Path(checkpoint, "commits", name).unlink(missing_ok=True)


def test_no_order_is_lost_when_the_clock_was_ahead(spark, scratch, monkeypatch):
    versions = customers(spark, [(1, "A", "US", "2020-01-01")])
    clean = [spark, f"{scratch}/landing/*", versions, f"{scratch}/out", f"{scratch}/checkpoint"]
    orders(spark, [order(1)]).write.parquet(f"{scratch}/landing/1")
    with monkeypatch.context() as ahead:
        micros = F.unix_micros
        ahead.setattr(stream.F, "unix_micros", lambda time: micros(time) + 3_600_000_000)
        stream.clean_feed(*clean).awaitTermination()
    orders(spark, [order(1), order(2)]).write.parquet(f"{scratch}/landing/2")
    for _ in range(2):
        stream.clean_feed(*clean).awaitTermination()
        assert sorted(r.order_id for r in stream.streamed_clean_orders(spark, f"{scratch}/out").collect()) == [1, 2]
        _forget_last_commit(f"{scratch}/checkpoint")


def test_orders_wait_for_their_customers(spark, scratch):
    """Made-up feeds; customers arrive before, with and after their orders, or never."""
    steps = [([order(1), order(2, customer_id=2), order(3, customer_id=None), order(4, customer_id=9)], [1, None]),
             ([order(2, customer_id=1), order(5, customer_id=3), order(6, amount=-1.0)], [3, 1]),
             ([], [2]), ([order(7, customer_id=2), order(4, customer_id=1)], [5])]
    paths = f"{scratch}/orders/*", f"{scratch}/customers/*", f"{scratch}/out", f"{scratch}/checkpoint"
    for n, (some_orders, ids) in enumerate(steps):
        if some_orders:
            orders(spark, some_orders).write.parquet(f"{scratch}/orders/{n}")
        customers(spark, [(i, "A", "US", None) for i in ids]).write.parquet(f"{scratch}/customers/{n}")
        stream.clean_two_feeds(spark, *paths).awaitTermination()
        if n == 2:
            _forget_last_commit(paths[3])
    got = sorted((r.order_id, r.customer_id, r.released) for r in stream.orders_and_waiting(spark, paths[2]).collect())
    assert got == [(1, 1, True), (2, 2, True), (3, None, False), (4, 9, False), (5, 3, True), (7, 2, True)]


def test_state_of_an_order_holds_each_value_once(spark):
    """The state has a row for every order id ever seen, so its size decides what a long feed costs."""
    feed = orders(spark, [order(1, amount=7.0), order(1, amount=5.0), order(None)]).withColumn(stream.ARRIVAL, F.lit("s1"))
    state = stream.order_state(feed)
    kinds = [f.dataType.simpleString() for f in state.schema["best"].dataType.fields if f.dataType.simpleString() != "boolean"]
    assert kinds == [feed.schema[c].dataType.simpleString() for c in cleaning.SURVIVOR_ORDER]
    got = {(r.scope, r.key): (r.amount, r.last_arrival, r.seen) for r in state.select("scope", "key", *stream.best_copy(), "last_arrival", "seen").collect()}
    assert got == {("order", 1): (5.0, None, 2), ("order", None): (order(None)[3], None, 1), ("all", None): (None, "s1", 3)}
