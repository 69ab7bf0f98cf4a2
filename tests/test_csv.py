"""Landed CSV text, CSV sinks and the quarantine round trip."""

from __future__ import annotations

import datetime as dt
import glob
import math
import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from orderwash.plans import cleaning, landing, reports
from orderwash.session import conf_scope
from orderwash.sources import csv_io, csv_lines, csv_records
from orderwash.sources.tables import CLEAN_ORDERS_SCHEMA, ORDER_CSV_LINES_SCHEMA
from tests.builders import customers

HEADER = "order_id,customer_id,product_id,amount,ts,country"


def lines(spark, files):
    rows = [(name, i, text) for name, texts in files.items() for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, ORDER_CSV_LINES_SCHEMA)


def test_typed_scan_binds_by_position(spark):
    # Made-up landed lines, deliberately malformed for the test.
    df = lines(spark, {"a.csv": [
        HEADER,
        "1,7,3,12.50,2025-01-05 01:02:03,NP",
        '2,7,3,abc,2025-01-05 01:02:03,"US"',
        "3,7",
        "4,7,3,1.0,2025-01-05 01:02:03,NP,extra,more",
        "",
        "   ",
        "5,,3,NaN,x, NP ",
        "6,7,3,Infinity,x,NP",
        "7,7,3,$45.00,x,NP",
        "99999999999999999999,7,3,1e2,x,NP",
        "8,+7,-3,-.5,x,NP",
    ]})
    got = {r.line_no: r for r in csv_lines.typed_scan(df).collect()}
    assert sorted(got) == [2, 3, 4, 5, 8, 9, 10, 11, 12]
    assert (got[2].order_id, got[2].amount, got[2].country) == (1, 12.5, "NP")
    assert got[3].amount is None and got[3].country == "US"
    assert (got[4].customer_id, got[4].product_id, got[4].ts) == (7, None, None)
    assert got[5].country == "NP"
    assert got[8].customer_id is None and math.isnan(got[8].amount) and got[8].country == " NP "
    assert got[9].amount == float("inf") and got[10].amount is None
    assert got[11].order_id is None and got[11].amount == 100.0
    assert (got[12].customer_id, got[12].product_id, got[12].amount) == (7, -3, -0.5)


def test_header_validation_and_malformed_reasons(spark):
    # Made-up files with wrong headers and broken lines, for the test.
    df = lines(spark, {
        "good.csv": [HEADER, "1,7,3,1.0,2025-01-05 01:02:03,NP", "2,7", "3,7,3,abc,x,NP", ""],
        "upper.csv": [" ORDER_ID , Customer_ID,product_id,AMOUNT,ts,country", "4,7,3,1.0,x,NP"],
        "swapped.csv": ["order_id,customer_id,product_id,ts,amount,country", "5,7,3,x,1.0,NP"],
    })
    heads = {r.file_name: (r.header_ok, r.data_lines) for r in csv_lines.header_validation(df).collect()}
    assert heads == {"good.csv": (True, 3), "upper.csv": (True, 1), "swapped.csv": (False, 1)}
    bad = {(r.file_name, r.line_no): r.reason for r in csv_lines.malformed_lines(df).collect()}
    assert bad == {("good.csv", 3): "field_count", ("good.csv", 4): "bad_number", ("swapped.csv", 2): "header"}


def test_landing_survivor_is_first_file_then_line(spark):
    df = lines(spark, {
        "b.csv": [HEADER, "1,7,3,99.0,2025-01-05 01:02:03,NP"],
        "a.csv": [HEADER, "1,7,3,-1,2025-01-05 01:02:03,NP", "2,7,3,5.0,2025-01-05 01:02:03,NP"],
    })
    latest = cleaning.latest_customers(customers(spark, [(7, "A", "NP", "2020-01-01")]))
    got = [(r.order_id, r.amount) for r in landing.clean_landed_orders(df, latest).orderBy("order_id").collect()]
    assert got == [(2, 5.0)]


def test_single_csv_report_round_trips_without_exponent(spark, scratch):
    data = [(None, 7, 1, 12_345_678.91, None, dt.datetime(2025, 1, 1)),
            (None, 8, 1, 1.0, " NP ", dt.datetime(2025, 1, 1))]
    df = reports.revenue_by_country(spark.createDataFrame(data, CLEAN_ORDERS_SCHEMA))
    path = f"{scratch}/report"
    csv_io.write_csv(df, path, single_file=True)
    files = glob.glob(f"{path}/part-*.csv")
    assert len(files) == 1
    text = open(files[0]).read()
    assert "12345678.91" in text and "E" not in text
    back = csv_io.read_csv(spark, path, reports.REVENUE_BY_COUNTRY_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert {r.country for r in back.collect()} == {None, " NP "}
    csv_io.write_csv(df.limit(1), path, single_file=True)
    assert csv_io.read_csv(spark, path, reports.REVENUE_BY_COUNTRY_SCHEMA).count() == 1


def test_quarantine_round_trip_replays(spark, scratch):
    data = [(None, 1, 2, 3.5, " us", dt.datetime(2025, 1, 5, 1, 2, 3)),
            (9, 2, 2, 4.0, None, dt.datetime(2024, 12, 31, 23, 59, 59))]
    df = spark.createDataFrame(data, CLEAN_ORDERS_SCHEMA)
    path = f"{scratch}/quarantine"
    csv_io.write_csv(df, path)
    text = "".join(open(f).read() for f in sorted(glob.glob(f"{path}/part-*.csv")))
    assert "2025-01-05 01:02:03" in text
    back = csv_io.read_csv(spark, path, CLEAN_ORDERS_SCHEMA)
    assert back.columns == list(CLEAN_ORDERS_SCHEMA.fieldNames())
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_money_cast_never_uses_exponent(spark):
    df = spark.createDataFrame([(1e7 + 0.5,)], "amount double")
    from orderwash.functions.columns import money

    assert df.select(money("amount").cast("string")).first()[0] == "10000000.50"
    assert df.select(money("amount")).first()[0] == Decimal("10000000.50")


def test_typed_csv_files_pad_truncate_and_null_bad_numbers(spark, scratch):
    from orderwash.sources.tables import ORDER_CSV_SCHEMA

    folder = f"{scratch}/landed"
    import os

    # A made-up CSV file with an empty amount, a non-number, a short row and a long row.
    os.makedirs(folder)
    with open(f"{folder}/orders.csv", "w") as f:
        f.write(HEADER + "\n")
        f.write("1,7,3,,2025-01-05 01:02:03,NP\n")
        f.write("2,7,3,abc,2025-01-05 01:02:03,NP\n")
        f.write("3,7\n")
        f.write("4,7,3,1.5,2025-01-05 01:02:03,NP,extra\n")
    got = {r.order_id: r for r in csv_io.read_csv(spark, folder, ORDER_CSV_SCHEMA).collect()}
    assert got[1].amount is None and got[2].amount is None
    assert got[3].product_id is None and got[3].country is None
    assert got[4].amount == 1.5 and got[4].country == "NP"


def test_header_check_rejects_swapped_columns(spark, scratch):
    from orderwash.sources.tables import ORDER_CSV_SCHEMA

    import os

    folder = f"{scratch}/swapped"
    os.makedirs(folder)
    with open(f"{folder}/orders.csv", "w") as f:
        f.write("order_id,customer_id,product_id,ts,amount,country\n1,7,3,2025-01-05 01:02:03,1.5,NP\n")
    assert csv_io.read_csv(spark, folder, ORDER_CSV_SCHEMA).first().amount is None
    try:
        csv_io.read_csv(spark, folder, ORDER_CSV_SCHEMA, check_header=True).collect()
    except Exception as exc:
        assert "header" in str(exc).lower() or "schema" in str(exc).lower()
    else:
        raise AssertionError("a swapped header must fail the checked read")


def test_replayed_quarantine_recovers_customers_that_appeared(spark, scratch):
    data = [(5, 1, 2, 3.5, "US", dt.datetime(2025, 1, 5, 1, 2, 3)),
            (6, 2, 2, 4.0, "NP", dt.datetime(2025, 1, 6, 1, 2, 3)),
            (None, 3, 2, 4.0, "NP", dt.datetime(2025, 1, 7, 1, 2, 3))]
    path = f"{scratch}/quarantine"
    csv_io.write_quarantine(spark.createDataFrame(data, CLEAN_ORDERS_SCHEMA), path)
    later = cleaning.latest_customers(customers(spark, [(5, "A", "US", "2020-01-01")]))
    recovered, still = cleaning.replay_quarantine(csv_io.read_csv(spark, path, CLEAN_ORDERS_SCHEMA), later)
    assert [r.order_id for r in recovered.collect()] == [1]
    assert sorted(r.order_id for r in still.collect()) == [2, 3]
    assert recovered.columns == list(CLEAN_ORDERS_SCHEMA.fieldNames())


def test_any_text_and_number_round_trips(spark, scratch):
    """Made-up texts with everything that CSV has to quote."""
    texts = [None, "", " ", " a ", 'say "hi"', "a,b", "line\nbreak", "cr\rhere", "crlf\r\nhere", "back\\slash\\", '\\"', '"', "null", "#x"]
    df = spark.createDataFrame([(i, t, float("nan") if i % 2 else 1.5, t) for i, t in enumerate(texts)],
                               "i bigint, a string, x double, b string")
    csv_io.write_csv(df, f"{scratch}/texts")
    back = csv_io.read_csv(spark, f"{scratch}/texts", df.schema, line_breaks=True).orderBy("i").collect()
    assert [(r.a, r.b) for r in back] == [(t, t) for t in texts]
    assert [str(r.x) for r in back] == ["nan" if i % 2 else "1.5" for i in range(len(texts))]


def test_line_breaks_in_a_file_that_many_tasks_read(spark, scratch):
    # Made-up texts with quotes and line breaks in all places.
    parts = ["a", '"', "\n", ",", " ", "é", '""', "\n\n", "x" * 30]
    draw = random.Random(6)
    rows = [(n, draw.random(), "".join(draw.choices(parts, k=draw.randint(1, 12))), None if n % 7 == 0 else "") for n in range(3000)]
    rows = [(n, x, text if text.strip() else "t" + text, other) for n, x, text, other in rows]
    schema = StructType([StructField(c, t) for c, t in (("n", LongType()), ("x", DoubleType()), ("text", StringType()), ("other", StringType()))])
    csv_io.write_csv(spark.createDataFrame(rows, schema), scratch + "/one", single_file=True)
    with conf_scope(spark, {"spark.sql.files.maxPartitionBytes": 4000, "spark.sql.files.openCostInBytes": 0}):
        got = csv_io.read_csv(spark, scratch + "/one", schema, line_breaks=True)
        assert sorted(map(tuple, got.collect())) == rows
        assert csv_records.csv_records(spark, scratch + "/one").count() == 3000
        assert spark.read.text(scratch + "/one").rdd.getNumPartitions() > 20


@pytest.mark.parametrize("most", [1_000_000, 0])
def test_only_records_of_several_lines_are_put_together(spark, scratch, monkeypatch, most):
    """Made-up records; many broken lines are looked up in another way than few, with the same result."""
    monkeypatch.setattr(csv_records, "PIECE_ROWS", most)
    Path(scratch, "a.csv").write_text('id,name\n1,plain\n\n2,"two\n\nlines"\n3,"a ""b"""\n4,"end\n"\n5,last\n')
    Path(scratch, "b.csv").write_text('id,name\n6,"x\ny\nz"\r\n')
    records = csv_records.csv_records(spark, scratch)
    assert sorted(r.record for r in records.collect()) == ["1,plain", '2,"two\n\nlines"', '3,"a ""b"""', '4,"end\n"', "5,last", '6,"x\ny\nz"']
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan  # It would shuffle and sort the text of all lines.
