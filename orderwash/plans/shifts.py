"""Lasting shifts in daily revenue, found by cutting each series into periods of steady level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.functions.columns import money
from orderwash.operators.joins import enrich
from orderwash.plans.tuning import default_shuffle_width
from orderwash.session import materialise


def steady_periods(values: np.ndarray, shortest: int) -> list[int]:
    """Starts of the periods that minimise squared deviations from each period's mean plus a price for each cut.

    The price is ``2 * noise * ln(n)``, where noise is half the mean squared step from one value to the next.  Among equal
    totals, fewer cuts win, then earlier ones.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    values = values - values[0]  # keeps sums small, and those of a constant series exact
    price = np.mean(np.diff(values) ** 2) * np.log(n)
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values ** 2))
    close = 1e-12 * squares[-1]
    # From the last start to the first: the best total and number of cuts of all that follows, and the next cut.
    total, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    total[n], cuts[n] = -price, -1
    for start in range(n - shortest, -1, -1):
        ends = np.append(np.arange(start + shortest, n - shortest + 1), n)
        level = sums[ends] - sums[start]
        cost = squares[ends] - squares[start] - level ** 2 / (ends - start) + price + total[ends]
        best = np.flatnonzero(cost <= cost.min() + close)
        best = best[cuts[ends[best]] == cuts[ends[best]].min()][0]
        total[start], cuts[start], following[start] = cost[best], cuts[ends[best]] + 1, ends[best]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def lasting_revenue_shifts(clean: DataFrame, products: DataFrame, shortest: int = 28) -> DataFrame:
    """The periods between lasting shifts in the daily revenue of each category and product, with their mean revenue.

    ``product_id`` is null for a whole category.  A series has one value for each day on which anything was sold, so a task that
    holds a whole series has no more rows than there are days, however many orders.
    """
    sold = enrich(clean.select("product_id", F.to_date("ts").alias("day"), money("amount").alias("amount")),
                  products.select("product_id", "category"), "product_id")
    of_product = materialise(sold.groupBy("category", "product_id", "day").agg(F.sum("amount").alias("revenue")))
    of_category = of_product.groupBy("category", F.lit(None).cast("long").alias("product_id"), "day").agg(F.sum("revenue").alias("revenue"))
    # One entry for each calendar day.
    days = [row.day for row in of_product.select("day").distinct().orderBy("day").toLocalIterator()]

    def periods(series: pd.DataFrame) -> pd.DataFrame:
        daily = pd.Series(series["cents"].to_numpy(float), index=series["day"]).reindex(days, fill_value=0.0).to_numpy()
        starts = steady_periods(daily, shortest)
        rows = [(series["category"].iloc[0], series["product_id"].iloc[0], days[a], days[b - 1], b - a, daily[a:b].mean() / 100)
                for a, b in zip(starts, [*starts[1:], len(days)])]
        return pd.DataFrame(rows, columns=["category", "product_id", "first_date", "last_date", "dates", "daily_revenue"]).astype({"product_id": "Int64"})

    series = of_product.unionByName(of_category).withColumn("cents", (F.col("revenue") * 100).cast("long")).drop("revenue")
    # Series are short but take long to cut, so they are spread over all cores, which adaptive execution would not do for so few rows.
    spread = series.repartition(default_shuffle_width(clean.sparkSession), "category", "product_id")
    return spread.groupBy("category", "product_id").applyInPandas(
        periods, "category string, product_id long, first_date date, last_date date, dates long, daily_revenue double")
