"""Physical plans: join strategies, pre-shuffle limits, pushdown and no Python on default paths."""

from __future__ import annotations

import pytest

from orderwash.plans import bands, cleaning, jobs, reports, tuning
from orderwash.session import conf_scope, materialise


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def inputs(spark, small_folder):
    return jobs.Inputs(spark, small_folder)


def test_merge_variant_is_sort_merge_without_broadcast(spark, inputs):
    text = formatted(jobs.customer_country_revenue_merge(spark, inputs.folder))
    assert "SortMergeJoin Inner" in text
    assert "Broadcast" not in text


def test_broadcast_variant_broadcasts_customers(spark, inputs):
    with conf_scope(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        text = formatted(tuning.customer_country_revenue_broadcast(inputs.clean, inputs.latest))
    assert "BroadcastHashJoin Inner" in text and "SortMergeJoin Inner" not in text


def test_dedup_limits_each_key_before_the_shuffle(spark, inputs):
    text = formatted(inputs.clean)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_top_customers_has_no_global_sort_of_customers(spark, inputs):
    text = formatted(reports.top_customers(inputs.clean, inputs.latest))
    assert "TakeOrderedAndProject" in text


def test_best_category_limits_before_the_shuffle(spark, inputs):
    summary = reports.customer_order_summary(inputs.clean, inputs.latest)
    text = formatted(reports.top_customers_per_country(summary, 3))
    assert text.count("WindowGroupLimit") >= 2


def test_filters_and_columns_reach_the_scan(spark, inputs):
    text = formatted(jobs.valid_amounts(spark, inputs.folder))
    assert "PushedFilters: [IsNotNull(amount)" in text
    text = formatted(reports.revenue_by_category(inputs.clean, inputs.products))
    assert "ReadSchema: struct<product_id:bigint,category:string>" in text


def test_default_paths_run_no_python(spark, inputs):
    for df in (reports.revenue_by_country(inputs.clean), bands.size_band_counts(inputs.clean),
               reports.best_category_per_country(inputs.clean, inputs.products)):
        text = formatted(df)
        assert "EvalPython" not in text
    assert "EvalPython" in formatted(bands.size_band_counts(inputs.clean, impl="udf"))


def test_scoped_settings_are_restored(spark, inputs):
    before_width = spark.conf.get("spark.sql.shuffle.partitions")
    before_aqe = spark.conf.get("spark.sql.adaptive.enabled")
    tuning.customer_country_revenue_sized(inputs.clean, inputs.latest, partitions=3)
    tuning.skewed_revenue(inputs.clean, partitions=5)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before_width
    assert spark.conf.get("spark.sql.adaptive.enabled") == before_aqe


def test_tuning_variants_agree(spark, inputs):
    def rows(df):
        return sorted((r[0], round(r[1], 2)) for r in df.collect())

    base = rows(reports.revenue_by_customer_country(inputs.clean, inputs.latest))
    assert rows(tuning.customer_country_revenue_merge(inputs.clean, inputs.latest)) == base
    assert rows(tuning.customer_country_revenue_broadcast(inputs.clean, inputs.latest)) == base
    assert rows(tuning.customer_country_revenue_broadcast(inputs.clean, inputs.latest, piece_rows=20)) == base
    for width in (1, 3, 17):
        assert rows(tuning.customer_country_revenue_sized(inputs.clean, inputs.latest, width)) == base


def test_two_reports_read_one_computation_and_release_it(spark, inputs):
    recent = jobs.recent_orders_with_category(spark, inputs.folder)
    assert recent.storageLevel.useMemory
    assert "InMemoryTableScan" in formatted(tuning.cached_revenue_by_category(recent))
    months = jobs.cached_orders_by_month(spark, inputs.folder)
    again = jobs.recent_orders_with_category(spark, inputs.folder)
    assert again is recent and recent.storageLevel.useMemory
    categories = jobs.cached_revenue_by_category(spark, inputs.folder)
    assert not recent.storageLevel.useMemory
    assert months.agg({"count": "sum"}).first()[0] == recent.count()
    assert categories.count() == recent.select("category").distinct().count()


def test_a_failed_user_still_waits(spark):
    shared = tuning.SharedResult(spark.range(3), ["one"])
    with pytest.raises(ValueError), shared.used_by("one"):
        raise ValueError
    assert not shared.released and shared.frame.storageLevel.useMemory
    with shared.used_by("one"):
        pass
    assert shared.released and not shared.frame.storageLevel.useMemory


@pytest.mark.parametrize("name", ["top_customers", "customer_order_summary", "aov_by_signup_year", "cohort_revenue", "approx_top_customers",
                                  "revenue_by_customer_country", "top_customers_per_country", "time_to_next_order"])
def test_orders_are_added_up_per_customer_before_customers_join(spark, inputs, name):
    with conf_scope(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        lines = getattr(jobs, name)(spark, inputs.folder)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    scans = [i for i, line in enumerate(lines) if "Relation" in line and "loaded_at" in line]
    for scan in scans:  # From the order feed upwards, the first step per customer must come before any join.
        above, depth = [], len(lines[scan])
        for line in reversed(lines[:scan]):
            indent = len(line) - len(line.lstrip(" :+-"))
            if indent < depth:
                above.append(line.strip(" :+-"))
                depth = indent
        steps = [line for line in above if line.startswith(("Join", "Aggregate [customer_id"))]
        assert not steps or steps[0].startswith("Aggregate"), steps


def test_agree_tolerates_last_bit_differences_only(spark):
    left = spark.createDataFrame([("a", 0.1 + 0.2), (None, 5.0)], "k string, v double")
    right = spark.createDataFrame([("a", 0.3), (None, 5.0)], "k string, v double")
    assert tuning.agree(left, right, ["k"])
    assert not tuning.agree(left, spark.createDataFrame([("a", 0.31), (None, 5.0)], "k string, v double"), ["k"])
    assert not tuning.agree(left, spark.createDataFrame([("a", 0.3)], "k string, v double"), ["k"])


def test_a_hot_customer_is_split_when_orders_are_staged(spark):
    """Made-up feed in which one customer has nearly all orders."""
    feed = spark.range(200_000, numPartitions=8).selectExpr(
        "id AS order_id", "IF(id % 50 = 0, id % 997, 1) AS customer_id", "1L AS product_id", "1.5D AS amount",
        "'2025-01-01 00:00:00' AS ts", "'NP' AS country", "timestamp_seconds(id) AS loaded_at")
    ids = materialise(spark.range(1000).withColumnRenamed("id", "customer_id"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": -1, "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB"}
    with conf_scope(spark, settings):
        for df in (cleaning.stage_orders(feed, ids), cleaning.clean_orders(feed, ids), cleaning.orphan_orders(feed, ids)):
            df.collect()
            assert "skew=true" in plan(df)
