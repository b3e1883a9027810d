"""Typing of feed text into numbers and business times.

Bad text becomes NULL instead of failing the job, matching a tolerant loader:
integers accept integral decimal text (``'3.0'`` is 3), decimals accept any
finite number and round half away from zero to the stored scale, and times
must be ``M/d/yyyy H:mm`` on a real calendar day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide exact decimal used as the first step of numeric typing.
_WIDE = "decimal(38,18)"

# Business-time text format of the feed (one or two digits for month, day, hour).
FEED_TIME_FORMAT = "M/d/yyyy H:mm"


def _wide_number(text: Column) -> Column:
    return F.trim(text).try_cast(_WIDE)


def to_long(text: Column) -> Column:
    """Integral numeric text to a 64-bit integer, else NULL."""
    wide = _wide_number(text)
    return F.when(wide == F.floor(wide), wide.try_cast("bigint"))


def to_int(text: Column) -> Column:
    """Integral numeric text to a 32-bit integer, else NULL."""
    wide = _wide_number(text)
    return F.when(wide == F.floor(wide), wide.try_cast("int"))


def to_decimal(text: Column, precision: int, scale: int) -> Column:
    """Finite numeric text to ``decimal(precision, scale)``, half away from zero."""
    return _wide_number(text).try_cast(f"decimal({precision},{scale})")


def to_business_time(text: Column) -> Column:
    """Feed time text to a zone-less timestamp, NULL when unparsable.

    Only the day comes from the parsed instant: hours and minutes are read from the
    text, since the session's zone may skip or repeat them.
    """
    parsed = F.try_to_timestamp(text, F.lit(FEED_TIME_FORMAT))
    hour, minute = (F.split(text, "[ :]")[i].try_cast("int") for i in (1, 2))
    return F.when(parsed.isNotNull(), parsed.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), hour, minute, F.lit(0)))
