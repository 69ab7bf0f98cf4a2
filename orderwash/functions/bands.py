"""The size band as a Python scalar function.

This is the slow form kept to compare against the built-in expression in
``columns.size_band``.  The function body imports nothing from this package,
so Python workers can unpickle it without the package installed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderwash.functions.columns import SIZE_CUTS, SIZE_LABELS


def size_band_udf(c: str | Column = "amount", cuts: tuple[float, float] = SIZE_CUTS,
                  labels: tuple[str, str, str] = SIZE_LABELS, use_arrow: bool = True) -> Column:
    """Apply the size band through a Python function; same results as the built-in."""
    low, high = float(cuts[0]), float(cuts[1])
    small, medium, large = labels

    def band(amount):
        if amount is None or amount != amount:
            return None
        if amount > high:
            return large
        if amount > low:
            return medium
        return small

    fn = F.udf(band, "string", useArrow=use_arrow)
    return fn(F.col(c) if isinstance(c, str) else c)
