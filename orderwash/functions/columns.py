"""Scalar and aggregate column expressions.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order times are exactly "yyyy-MM-dd HH:mm:ss": 19 characters, zero padded.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Signup days are exactly "yyyy-MM-dd": 10 characters, zero padded.
DATE_FORMAT = "yyyy-MM-dd"
DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

MONEY_TYPE = "decimal(18,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(c: str | Column, fmt: str = TIMESTAMP_FORMAT, shape: str | None = None) -> Column:
    """Parse a wall-clock string strictly; null when it is not exactly ``fmt``.

    The shape check rejects surrounding spaces, fractions, a ``T`` separator
    and unpadded fields before the parser rejects impossible dates.  It
    defaults to the shape of the standard order-time format.
    """
    s = _col(c)
    if shape is None and fmt == TIMESTAMP_FORMAT:
        # A text of this shape can be cast, which is as strict about impossible dates and much faster than a
        # parser with a pattern.  The local times differ if the time zone skips that hour.
        parsed = s.try_cast("timestamp")
        return F.when(s.rlike(TIMESTAMP_SHAPE) & (parsed.cast("timestamp_ntz") == s.try_cast("timestamp_ntz")), parsed)
    parsed = F.try_to_timestamp(s, F.lit(fmt))
    # Formatting the result must give the text back, so a lenient parser policy
    # cannot roll an impossible date (February 30) over into the next month.
    exact = F.date_format(parsed, fmt) == s
    return F.when(s.rlike(shape) & exact, parsed) if shape else F.when(exact, parsed)


def strict_date(c: str | Column, fmt: str = DATE_FORMAT, shape: str = DATE_SHAPE) -> Column:
    """Parse a calendar day strictly; null when it is not exactly ``fmt``."""
    s = _col(c)
    day = F.try_to_timestamp(s, F.lit(fmt)).cast("date")
    return F.when(s.rlike(shape) & (F.date_format(day, fmt) == s), day)


def usable_amount(c: str | Column = "amount") -> Column:
    """True when an amount is present, finite and above zero.

    Never null: the leading null test makes the conjunction false for a null
    amount, and the plain comparisons push down to Parquet scans.
    """
    a = _col(c)
    return a.isNotNull() & ~F.isnan(a) & (a > 0) & (a < F.lit(float("inf")))


def money(c: str | Column = "amount") -> Column:
    """An amount taken at two decimals (half up) as ``decimal(18,2)``."""
    return _col(c).cast(MONEY_TYPE)


def money_sum(c: str | Column = "amount") -> Column:
    """Exact sum of amounts at two decimals, as ``decimal(18,2)``.

    Casting each amount before summing makes the total independent of the
    order in which partial sums are combined.
    """
    return F.sum(money(c)).cast(MONEY_TYPE)


def half_up_mean(cents: str | Column, n: str | Column) -> Column:
    """``cents / n`` rounded half up to whole cents, as a double in currency units.

    Integer arithmetic only, so there is no intermediate rounding; null when
    ``n`` is zero.
    """
    c, k = _col(cents), _col(n)
    numerator = F.abs(c) * 2 + k
    denominator = k * 2
    exact_multiple = (numerator - F.pmod(numerator, denominator)).cast("decimal(38,0)")
    quotient = (exact_multiple / denominator.cast("decimal(38,0)")).cast("bigint")
    return F.when(k > 0, (F.signum(c) * quotient) / 100).cast("double")


def money_avg(c: str | Column = "amount") -> Column:
    """Exact mean of amounts at two decimals, rounded half up to 2, as double."""
    return half_up_mean(F.sum((money(c) * 100).cast("bigint")), F.count(_col(c)))


def nulls_last(*cols: str | Column) -> list[Column]:
    """Sort keys that order each column ascending with nulls after values.

    Used inside ``struct`` minimums, where Spark would otherwise put nulls
    first: each column is preceded by its null flag.
    """
    keys: list[Column] = []
    for i, c in enumerate(cols):
        col = _col(c)
        keys.append(col.isNull().alias(f"_n{i}"))
        keys.append(col.alias(f"_v{i}"))
    return keys


# Size bands: an amount above the upper cut is large, above the lower cut medium, else small.
SIZE_CUTS = (50.0, 200.0)
SIZE_LABELS = ("small", "medium", "large")


def size_band(c: str | Column = "amount", cuts: tuple[float, float] = SIZE_CUTS,
              labels: tuple[str, str, str] = SIZE_LABELS) -> Column:
    """Band of an amount with exclusive cuts; null for a null or NaN amount."""
    a = _col(c)
    low, high = cuts
    return (
        F.when(a.isNull() | F.isnan(a), F.lit(None).cast("string"))
        .when(a > F.lit(high), F.lit(labels[2]))
        .when(a > F.lit(low), F.lit(labels[1]))
        .otherwise(F.lit(labels[0]))
    )
