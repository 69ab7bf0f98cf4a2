"""Jobs whose result is not fixed, checked against brute force, exact answers or round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from orderwash.plans import sketches
from orderwash.operators.skew import key_skew_profile, partition_skew_profile
from orderwash.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _key(v):
    return (v is None, v)


def test_approx_distinct_within_five_percent(spark, folder):
    clean = jobs.clean_orders(spark, folder)
    exact = {r[0]: (r[1], r[2]) for r in clean.groupBy("country").agg(
        F.count(F.lit(1)), F.count_distinct("customer_id")).collect()}
    got = jobs.approx_distinct_customers_by_country(spark, folder).collect()
    assert {r.country for r in got} == set(exact)
    for r in got:
        orders, distinct = exact[r.country]
        assert r.orders == orders
        assert abs(r.distinct_customers - distinct) <= 0.05 * distinct


def test_approx_quantiles_are_members_within_rank_error(spark, folder):
    clean = jobs.clean_orders(spark, folder)
    amounts = {}
    for r in clean.select("country", "amount").collect():
        amounts.setdefault(r.country, []).append(r.amount)
    for r in jobs.approx_amount_quantiles(spark, folder).collect():
        values = sorted(amounts[r.country])
        assert r.orders == len(values)
        for target, q in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert q in values
            below = sum(v < q for v in values) / len(values)
            at_or_below = sum(v <= q for v in values) / len(values)
            assert below <= target + 0.01 and at_or_below >= target - 0.01


def test_heavy_hitters_meet_the_share_bounds(spark, folder):
    clean = jobs.clean_orders(spark, folder)
    n = clean.count()
    counts = {r[0]: r[1] for r in clean.groupBy("customer_id").count().collect()}
    got = {r.customer_id: r.est_orders for r in jobs.approx_top_customers(spark, folder).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.005 * n and abs(est - counts[c]) <= 0.005 * n for c, est in got.items())


def test_partition_profile_matches_brute_force(spark, folder):
    clean = jobs.clean_orders(spark, folder)
    profile = partition_skew_profile(spark, clean, ["country"], 5).first()
    per_part = clean.select("country").repartition(5, "country").groupBy(F.spark_partition_id()).count().collect()
    counts = sorted([r["count"] for r in per_part] + [0] * (5 - len(per_part)))
    assert profile.partitions == 5 and profile.empty_partitions == counts.count(0)
    assert profile.max_rows == counts[-1] and profile.median_rows == counts[2]


def test_key_profile_on_empty_and_tied_input(spark):
    empty = spark.createDataFrame([], "country string")
    row = key_skew_profile(empty, ["country"]).first()
    assert (row.groups, row.median_rows, row.max_rows, row.max_key) == (0, None, None, None)
    tied = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "country string")
    row = key_skew_profile(tied, ["country"]).first()
    assert (row.groups, row.median_rows, row.max_rows, row.max_key) == (3, 2.0, 2, "a")


def test_generated_dataset_round_trips(spark, small_folder):
    written = {r.table: r for r in jobs.generate_dirty_dataset(spark, small_folder).collect()}
    assert set(written) == {"products", "customers", "orders"}
    assert written["products"].rows == jobs.generate_products(spark, small_folder).count()
    assert written["orders"].rows == jobs.dirty_orders(spark, small_folder).count()
    from orderwash.sources import csv_io

    for name, job in (("products", jobs.generate_products), ("customers", jobs.generate_customers)):
        expected = job(spark, small_folder)
        back = csv_io.read_csv(spark, written[name].path, expected.schema)
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, expected.collect()))


def test_tuning_comparison_pairs_agree(spark, small_folder):
    rows = jobs.tuning_comparison(spark, small_folder).collect()
    assert {r.comparison for r in rows} == {"join", "shuffle_width", "adaptive", "cache", "bands"}
    assert all(r.same_result for r in rows) and all(r.seconds > 0 for r in rows)


def test_key_profile_with_two_key_columns(spark):
    df = spark.createDataFrame([("NP", "a"), ("NP", "a"), ("NP", "b"), (None, "a")], "country string, band string")
    row = key_skew_profile(df, ["country", "band"]).first()
    assert (row.groups, row.max_rows) == (3, 2)
    assert row.max_key == '{"country":"NP","band":"a"}'


def test_partition_profile_of_empty_input(spark):
    empty = spark.createDataFrame([], "country string")
    row = partition_skew_profile(spark, empty, ["country"], 4).first()
    assert (row.partitions, row.empty_partitions, row.max_rows, row.median_rows) == (4, 4, 0, 0.0)


def test_heavy_hitter_with_a_very_large_id(spark):
    rows = spark.range(200).selectExpr("IF(id % 2 = 0, 9007199254740993, id) AS customer_id")
    assert [(r.customer_id, r.est_orders) for r in sketches.heavy_hitter_customers(rows, 0.1).collect()] == [(9007199254740993, 100.0)]
