"""Tuning workloads: the same answer under different physical choices.

Each variant must return the same rows; only the plan differs.  Settings
are scoped to one job and restored afterwards, and because settings only
apply when an action runs, each scoped result is materialised inside its
scope with a reliable checkpoint (in ``spark.checkpoint.dir``).
"""

from __future__ import annotations

import time
from contextlib import contextmanager
from functools import reduce
from threading import Lock
from typing import Callable, Iterable, Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.operators.joins import PIECE_ROWS, broadcast_pieces
from orderwash.plans.bands import size_band_counts
from orderwash.plans.reports import count_by_month, revenue_by, revenue_by_customer_country
from orderwash.session import conf_scope, materialise


def agree(left: DataFrame, right: DataFrame, keys: list[str], tolerance: float = 1e-9) -> bool:
    """True when two keyed results have the same keys and values.

    Keys match null-safely; doubles may differ by ``tolerance`` relative to
    their size (sums of doubles depend on the order of addition), other
    values must be equal.  Both sides are small aggregates.
    """
    if not keys:
        raise ValueError("agree needs at least one key column")
    values = [c for c in left.columns if c not in keys]
    doubles = {c for c, t in left.dtypes if t in ("double", "float")}
    a = left.select(*keys, *[F.col(c).alias(f"_l_{c}") for c in values], F.lit(True).alias("_l"))
    b = right.select(*keys, *[F.col(c).alias(f"_r_{c}") for c in values], F.lit(True).alias("_r"))
    cond = None
    for k in keys:
        eq = a[k].eqNullSafe(b[k])
        cond = eq if cond is None else cond & eq
    joined = a.join(b, cond, "full_outer")
    mismatch = F.col("_l").isNull() | F.col("_r").isNull()
    for c in values:
        lv, rv = F.col(f"_l_{c}"), F.col(f"_r_{c}")
        if c in doubles:
            scale = F.greatest(F.abs(lv), F.abs(rv), F.lit(1.0))
            mismatch = mismatch | (F.abs(lv - rv) > F.lit(tolerance) * scale)
        else:
            mismatch = mismatch | ~lv.eqNullSafe(rv)
    return joined.filter(mismatch).isEmpty()


def default_shuffle_width(spark: SparkSession) -> int:
    """Twice the cores available to the application."""
    return 2 * spark.sparkContext.defaultParallelism


def customer_country_revenue_merge(orders: DataFrame, latest: DataFrame) -> DataFrame:
    """Revenue per customer country through a sort-merge join (neither side broadcast).

    The join keeps known customers only, so valid orders serve as well as clean ones.
    """
    return revenue_by_customer_country(orders, latest, strategy="merge")


def customer_country_revenue_broadcast(orders: DataFrame, latest: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """Revenue per customer country with the current customers broadcast, in pieces of about ``piece_rows``.

    Orders are summed per customer first, so each piece meets one row per customer.
    """
    spent = revenue_by(orders, "customer_id", name="amount")
    customers = latest.select("customer_id", F.col("country").alias("customer_country"))
    parts = [revenue_by(spent.join(piece, "customer_id"), "customer_country", name="amount")
             for piece in broadcast_pieces(customers, "customer_id", piece_rows)]
    return revenue_by(reduce(DataFrame.union, parts), "customer_country")


def customer_country_revenue_sized(clean: DataFrame, latest: DataFrame, partitions: int | None = None) -> DataFrame:
    """Revenue per customer country with the shuffle width set for this job only."""
    spark = clean.sparkSession
    width = partitions or default_shuffle_width(spark)
    with conf_scope(spark, {"spark.sql.shuffle.partitions": width}):
        return materialise(revenue_by_customer_country(clean, latest))


def skewed_revenue(clean: DataFrame, partitions: int | None = None) -> DataFrame:
    """Revenue per order country, run with adaptive execution off and then on.

    The two runs must agree; the job fails otherwise.  Settings are restored
    afterwards.  Partial aggregation keeps the hot country from landing in
    one task: each input partition sends one partial sum per country.
    """
    spark = clean.sparkSession
    width = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Clean once and keep only the two columns the comparison reads, so both runs
    # differ only in how the skewed aggregation is executed.
    measured = materialise(clean.select("country", "amount"))
    results = {}
    for aqe in ("false", "true"):
        with conf_scope(spark, {"spark.sql.adaptive.enabled": aqe, "spark.sql.shuffle.partitions": width}):
            results[aqe] = materialise(revenue_by(measured, "country"))
    if not agree(results["false"], results["true"], ["country"]):
        raise RuntimeError("revenue per country differs with adaptive execution on and off")
    return results["true"].select("country", "revenue")


@contextmanager
def shared(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` for several consumers, then release it when the block ends."""
    kept = df.persist(level)
    kept.count()
    try:
        yield kept
    finally:
        kept.unpersist(blocking=True)


class SharedResult:
    """A result that several named users read: computed by the first, kept, and released once all are done.

    Users may come in any order, at the same time, and more than once.  One that comes after the release makes Spark compute the rows again.
    """

    def __init__(self, df: DataFrame, users: Iterable[str], level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
        self.frame = df.persist(level)
        self._waiting = set(users)
        self._reading = 0
        self._lock = Lock()

    @property
    def released(self) -> bool:
        return not self._waiting and not self._reading

    @contextmanager
    def used_by(self, user: str) -> Iterator[DataFrame]:
        """Read the rows in this block; a user whose block fails still counts as waiting."""
        with self._lock:
            self._reading += 1
        try:
            yield self.frame
            self._waiting.discard(user)
        finally:
            with self._lock:
                self._reading -= 1
                if self.released:
                    self.frame.unpersist(blocking=True)


def cached_revenue_by_category(recent: DataFrame) -> DataFrame:
    """First consumer of the shared recent orders: unrounded revenue per category."""
    return revenue_by(recent, "category")


def cached_orders_by_month(recent: DataFrame) -> DataFrame:
    """Second consumer of the shared recent orders: rows per month number."""
    return count_by_month(recent)


def _timed(action: Callable[[], object]) -> float:
    start = time.perf_counter()
    action()
    return time.perf_counter() - start


def _run(df: DataFrame) -> None:
    df.write.format("noop").mode("overwrite").save()


def tuning_comparison(spark: SparkSession, clean: DataFrame, latest: DataFrame, products: DataFrame,
                      repeats: int = 2, start: str = "2025-01-01 00:00:00") -> DataFrame:
    """Time five before-and-after comparisons and check each pair returns the same rows.

    Clean orders and current customers are computed once and checkpointed,
    so each timing measures the variant, not the cleaning.  Each variant runs
    ``repeats`` times and the best time is kept, so warm-up is not mistaken
    for a gain.  Returns one row per variant: comparison, variant, seconds,
    result rows and whether the pair agreed.
    """
    from orderwash.plans.reports import recent_orders_with_category

    clean = materialise(clean)
    latest = materialise(latest)
    recent = recent_orders_with_category(clean, products, start)
    rows = []

    def measure(comparison, variant, build, settings):
        with conf_scope(spark, settings):
            df = build()
            best = min(_timed(lambda: _run(df)) for _ in range(repeats))
            result = materialise(df)
        rows.append((comparison, variant, best, result))

    base = {"spark.sql.adaptive.enabled": "false"}
    width = default_shuffle_width(spark)
    measure("join", "sort_merge", lambda: customer_country_revenue_merge(clean, latest), base)
    measure("join", "broadcast", lambda: customer_country_revenue_broadcast(clean, latest), base)
    measure("shuffle_width", "200", lambda: customer_country_revenue_broadcast(clean, latest),
            {**base, "spark.sql.shuffle.partitions": 200})
    measure("shuffle_width", str(width), lambda: customer_country_revenue_broadcast(clean, latest),
            {**base, "spark.sql.shuffle.partitions": width})
    measure("adaptive", "off", lambda: revenue_by(clean, "country"), {**base, "spark.sql.shuffle.partitions": 200})
    measure("adaptive", "on", lambda: revenue_by(clean, "country"),
            {"spark.sql.adaptive.enabled": "true", "spark.sql.shuffle.partitions": 200})
    measure("cache", "recomputed", lambda: cached_revenue_by_category(recent), base)
    with shared(recent) as kept:
        measure("cache", "shared", lambda: cached_revenue_by_category(kept), base)
    measure("bands", "python_function", lambda: size_band_counts(clean, impl="udf"), base)
    measure("bands", "builtin", lambda: size_band_counts(clean), base)

    out = []
    by_comparison: dict[str, list] = {}
    for comparison, variant, seconds, result in rows:
        by_comparison.setdefault(comparison, []).append((variant, seconds, result))
    for comparison, variants in by_comparison.items():
        results = [r for _, _, r in variants]
        keys = [c for c, t in results[0].dtypes if t not in ("double", "bigint")]
        same = all(agree(results[0], other, keys) for other in results[1:])
        for variant, seconds, result in variants:
            out.append((comparison, variant, float(seconds), result.count(), same))
    return spark.createDataFrame(
        out, "comparison string, variant string, seconds double, result_rows bigint, same_result boolean")
