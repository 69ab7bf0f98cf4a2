"""Landed CSV order files held as text lines.

The landing table has one row per physical line (file name, line number,
text).  These functions parse it with Spark string expressions, so each
line is handled independently and the work spreads over all tasks however
the files are sized.  Fields split on commas, a field wrapped in double
quotes loses them, and every field binds by position to the declared
order layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Expected header of a landed order file, in order.
ORDER_CSV_COLUMNS = ("order_id", "customer_id", "product_id", "amount", "ts", "country")
ID_COLUMNS = ("order_id", "customer_id", "product_id")

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Literal spellings of the non-finite doubles.
NAN_TEXT = "NaN"
POS_INF_TEXTS = ("Infinity", "+Infinity")
NEG_INF_TEXT = "-Infinity"


def is_blank(line: Column) -> Column:
    return F.trim(line) == F.lit("")


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def _field(fields: Column, i: int) -> Column:
    raw = F.get(fields, i)
    unquoted = F.regexp_replace(raw, r'^"(.*)"$', "$1")
    return F.nullif(unquoted, F.lit(""))


def parse_long(text: Column) -> Column:
    """A signed whole number within 64 bits, else null."""
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast("bigint"))


def parse_double(text: Column) -> Column:
    """A decimal number, ``NaN`` or ``Infinity``; anything else is null."""
    return (
        F.when(text.rlike(DECIMAL_NUMBER), text.try_cast("double"))
        .when(text == F.lit(NAN_TEXT), F.lit(float("nan")))
        .when(text.isin(*POS_INF_TEXTS), F.lit(float("inf")))
        .when(text == F.lit(NEG_INF_TEXT), F.lit(float("-inf")))
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after each file's header that are not blank."""
    return lines.filter((F.col("line_no") != 1) & ~is_blank(F.col("line")))


def typed_scan(lines: DataFrame) -> DataFrame:
    """One typed order row per non-blank data line.

    Missing trailing fields and empty fields are null, extra fields are
    dropped, and a field that is not a valid number of its column's type is
    null (so ``abc`` as an amount later counts as a bad amount).
    """
    fields = _fields(F.col("line"))
    text = [_field(fields, i) for i in range(len(ORDER_CSV_COLUMNS))]
    return data_lines(lines).select(
        "file_name",
        "line_no",
        parse_long(text[0]).alias("order_id"),
        parse_long(text[1]).alias("customer_id"),
        parse_long(text[2]).alias("product_id"),
        parse_double(text[3]).alias("amount"),
        text[4].alias("ts"),
        text[5].alias("country"),
    )


def _header_ok(header: Column, expected: tuple[str, ...]) -> Column:
    names = F.transform(F.split(header, ",", -1), lambda n: F.lower(F.trim(n)))
    want = F.array(*[F.lit(n.lower()) for n in expected])
    return F.coalesce(names == want, F.lit(False))


def header_validation(lines: DataFrame, expected: tuple[str, ...] = ORDER_CSV_COLUMNS) -> DataFrame:
    """One row per file: its header text, whether it matches, and its data-line count.

    A single aggregation by file name, partially aggregated before the
    shuffle, so a very large file never lands whole on one task.
    """
    first = F.col("line_no") == 1
    per_file = lines.groupBy("file_name").agg(
        F.max(F.when(first, F.col("line"))).alias("header"),
        F.count_if(~first & ~is_blank(F.col("line"))).alias("data_lines"),
    )
    return per_file.select(
        "file_name",
        "header",
        _header_ok(F.col("header"), expected).alias("header_ok"),
        "data_lines",
    )


def _bad_number(fields: Column) -> Column:
    bad = F.lit(False)
    for i in range(3):
        t = _field(fields, i)
        bad = bad | (t.isNotNull() & parse_long(t).isNull())
    amount = _field(fields, 3)
    return bad | (amount.isNotNull() & parse_double(amount).isNull())


def malformed_lines(lines: DataFrame, headers: DataFrame | None = None,
                    expected: tuple[str, ...] = ORDER_CSV_COLUMNS) -> DataFrame:
    """Data lines that do not fit the layout, with the first reason that applies.

    Reasons, in order: ``header`` (the file's header is wrong),
    ``field_count`` (not exactly six fields) and ``bad_number`` (an id or
    amount field that is present but not a number of its type).
    """
    if headers is None:
        headers = header_validation(lines, expected)
    fields = _fields(F.col("line"))
    joined = data_lines(lines).join(headers.select("file_name", "header_ok"), "file_name", "left")
    reason = (
        F.when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit("header"))
        .when(F.size(fields) != len(expected), F.lit("field_count"))
        .when(_bad_number(fields), F.lit("bad_number"))
    )
    return (
        joined.select("file_name", "line_no", "line", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
