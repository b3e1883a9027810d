"""Keep one row per key, chosen by an explicit, total ordering.

``row_number() == 1`` over the key lets Catalyst plan a ``WindowGroupLimit``
both before and after the shuffle, so a hot key (the bulk customer) is cut to
one row per map partition before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_one(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` (NULL keys form one group): the first by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_keep_rank", F.row_number().over(w)).where("_keep_rank = 1").drop("_keep_rank")


def earliest_first(ts: str, tiebreak: str) -> list[Column]:
    """Smallest timestamp first with NULL counting as latest, ties by smallest tiebreak."""
    return [F.col(ts).asc_nulls_last(), F.col(tiebreak).asc()]


def latest_first(ts: str, tiebreak: str) -> list[Column]:
    """Largest timestamp first with NULL counting as latest, ties by largest tiebreak."""
    return [F.col(ts).desc_nulls_first(), F.col(tiebreak).desc()]
