"""Keep one row per key with a total, deterministic survivor order.

The survivor is the first row of its key by the given sort keys, then by
every remaining column, so ties are broken by the whole row and the result
does not depend on input order or partitioning.  ``row_number() = 1`` lets
Spark apply the per-key limit before the shuffle as well as after it: a key
held by a third of all rows is reduced to one row per input partition
before it moves.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ascending_nulls_last(c: str | Column) -> Column:
    return F.asc_nulls_last(c) if isinstance(c, str) else c.asc_nulls_last()


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = ()) -> DataFrame:
    """One row per distinct ``keys`` (nulls form one group), the first by ``order``.

    ``order`` lists ascending sort keys (column names or expressions) with
    nulls last; the row's other columns break any remaining tie.
    """
    keys = list(keys)
    named = {o for o in order if isinstance(o, str)}
    rest = [c for c in df.columns if c not in keys and c not in named]
    sort = [_ascending_nulls_last(o) for o in order] + [F.asc_nulls_last(c) for c in rest]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("_survivor_rank", F.row_number().over(w)).filter(
        F.col("_survivor_rank") == 1).drop("_survivor_rank")
