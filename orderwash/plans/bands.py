"""Order-size band counts, as a built-in expression and as a Python function.

The two forms must agree row for row; ``size_band_parity`` returns the
surplus rows of either side and can fail the job when there are any.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwash.functions.bands import size_band_udf
from orderwash.functions.columns import SIZE_CUTS, size_band


def size_band_counts(clean: DataFrame, cuts: tuple[float, float] = SIZE_CUTS, impl: str = "builtin") -> DataFrame:
    """Orders per size band, ordered by band (null band first)."""
    band = size_band("amount", cuts) if impl == "builtin" else size_band_udf("amount", cuts)
    return (
        clean.select(band.alias("size"))
        .groupBy("size").agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.asc_nulls_first("size"))
    )


def size_band_by_country(clean: DataFrame, cuts: tuple[float, float] = SIZE_CUTS) -> DataFrame:
    """Orders per (order country, size band)."""
    return clean.groupBy("country", size_band("amount", cuts).alias("size")).agg(
        F.count(F.lit(1)).alias("count"))


def multiset_difference(left: DataFrame, right: DataFrame, left_side: str, right_side: str) -> DataFrame:
    """Rows occurring more often on one side, repeated by the surplus, tagged with the side."""
    return (
        left.exceptAll(right).select(F.lit(left_side).alias("side"), "*")
        .unionByName(right.exceptAll(left).select(F.lit(right_side).alias("side"), "*"))
    )


def size_band_parity(builtin: DataFrame, udf: DataFrame, strict: bool = True) -> DataFrame:
    """Surplus rows between the built-in and Python-function band counts.

    With ``strict`` the comparison (of a few bands) runs at once and fails if there are any.
    """
    diff = multiset_difference(builtin, udf, "builtin_only", "udf_only")
    if strict:
        surplus = diff.collect()
        if surplus:
            raise RuntimeError(f"size band forms disagree: {surplus}")
        return diff.sparkSession.createDataFrame([], diff.schema)
    return diff
