"""Calendar helpers: integer date keys and report months."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(ts: Column) -> Column:
    """``yyyymmdd`` integer of a date or timestamp; NULL stays NULL."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def key_to_date(key: Column) -> Column:
    """Date of a ``yyyymmdd`` integer key."""
    return F.make_date((key / 10000).cast("int"), ((key / 100) % 100).cast("int"), (key % 100).cast("int"))


def month_of_key(key: Column) -> Column:
    """First day of the month of a ``yyyymmdd`` key."""
    return F.make_date((key / 10000).cast("int"), ((key / 100) % 100).cast("int"), F.lit(1))
