"""Numeric helpers used by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, places: int) -> Column:
    """Round half away from zero (Spark's ``round``), as double."""
    return F.round(c.cast("double"), places)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double; NULL when the divisor is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column, places: int = 2) -> Column:
    """num * 100 / den rounded half up; NULL when the divisor is 0 or NULL."""
    return round_half_up(safe_ratio(num * F.lit(100), den), places)
