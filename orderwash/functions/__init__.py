"""Column expressions shared by the operators (all JVM-side built-ins)."""

from orderwash.functions.columns import (
    half_up_mean,
    money,
    money_avg,
    money_sum,
    nulls_last,
    size_band,
    strict_date,
    strict_timestamp,
    usable_amount,
)
from orderwash.functions.bands import size_band_udf

__all__ = [
    "half_up_mean",
    "money",
    "money_avg",
    "money_sum",
    "nulls_last",
    "size_band",
    "size_band_udf",
    "strict_date",
    "strict_timestamp",
    "usable_amount",
]
