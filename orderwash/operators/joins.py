"""Equi-joins with an explicit strategy.

``auto`` leaves the choice to Spark: with adaptive execution a shuffled join
becomes a broadcast join at run time when the measured side is small, which
is the size check.  ``merge`` forces a sort-merge join with neither side
broadcast.  ``broadcast_pieces`` is for a side that has to be broadcast
whatever its size.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About how many rows are broadcast at once.
PIECE_ROWS = 1_000_000

STRATEGIES = ("auto", "merge", "shuffle_hash")


def broadcast_pieces(side: DataFrame, key: str, piece_rows: int = PIECE_ROWS) -> list[DataFrame]:
    """Split ``side``, whose ``key`` is unique, by hash into pieces of about ``piece_rows`` rows, each to be broadcast.

    An inner join with each piece in turn gives the parts of the join with the whole side.
    """
    pieces = max(1, ceil(side.count() / piece_rows))
    return [F.broadcast(side.filter(F.pmod(F.xxhash64(key), F.lit(pieces)) == i)) for i in range(pieces)]


def with_strategy(small: DataFrame, strategy: str = "auto") -> DataFrame:
    """Return ``small`` carrying the join hint for ``strategy``."""
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; use one of {STRATEGIES}")
    if strategy == "merge":
        return small.hint("merge")
    if strategy == "shuffle_hash":
        return small.hint("shuffle_hash")
    return small


def enrich(fact: DataFrame, dim: DataFrame, key: str, strategy: str = "auto", how: str = "inner") -> DataFrame:
    """Join dimension columns onto ``fact`` by ``key``."""
    return fact.join(with_strategy(dim, strategy), key, how)


def matched(fact: DataFrame, dim: DataFrame, key: str, strategy: str = "auto") -> DataFrame:
    """Rows of ``fact`` whose ``key`` occurs in ``dim``; never multiplied (semi join)."""
    return fact.join(with_strategy(dim.select(key), strategy), key, "left_semi").select(*fact.columns)


def unmatched(fact: DataFrame, dim: DataFrame, key: str, strategy: str = "auto") -> DataFrame:
    """Rows of ``fact`` whose ``key`` is null or absent from ``dim`` (anti join)."""
    return fact.join(with_strategy(dim.select(key), strategy), key, "left_anti").select(*fact.columns)
