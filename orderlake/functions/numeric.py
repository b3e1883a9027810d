"""Exact rounding and safe ratios on decimals."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact(value: str) -> Column:
    """A decimal constant, so arithmetic with decimal columns stays exact (a float would make it double)."""
    return F.lit(Decimal(value))


def round_to(c: Column, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` and store as ``decimal(precision, scale)``.

    Doubles go through a wide decimal first so the rounding acts on the exact
    decimal value; values that overflow the stored precision become NULL.
    """
    return F.round(c.try_cast("decimal(38,18)"), scale).try_cast(f"decimal({precision},{scale})")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a decimal with 10 places, NULL on a zero or NULL denominator."""
    return F.try_divide(num.cast("decimal(28,10)"), F.nullif(den, F.lit(0)).cast("decimal(28,10)"))


def exact_avg(c: Column) -> Column:
    """Mean of the non-NULL values as a decimal (Spark's ``avg`` of integers is a double)."""
    return ratio(F.sum(c), F.count(c))
