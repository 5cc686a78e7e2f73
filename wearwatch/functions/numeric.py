"""Null-safe numeric column helpers shared by the rules.

Spark's ``least``/``greatest`` skip NULL, so a naive clamp turns a missing value
into a bound. Every helper here keeps NULL as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp(x: str | Column, lo: float, hi: float) -> Column:
    """min(hi, max(lo, x)); NULL stays NULL."""
    x = col_or(x)
    return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.lit(float(hi)), F.greatest(F.lit(float(lo)), x)))


def round_half_up(x: str | Column, places: int) -> Column:
    """floor(x * 10^places + 0.5) / 10^places, the rounding every report uses.

    Written as floor-plus-half so that Spark and SQL engines agree to the last digit.
    """
    scale = float(10 ** places)
    return F.floor(col_or(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def nan_to_null(x: str | Column) -> Column:
    x = col_or(x)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, NULL when den is NULL or 0 (ANSI mode raises on a zero divisor)."""
    return F.try_divide(num, F.when(den == 0, F.lit(None).cast("double")).otherwise(den))
