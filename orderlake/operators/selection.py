"""Buckets of equal size by order of value, without sorting the rows.

Which bucket a row falls into depends on a few cut rows only. An approximate
quantile summary, exact to a small share of the rows, tells between which values a cut lies. Counting
the values in that narrow span finds it exactly. Rows that share the cut value are divided
by a second column in the same way. Only these spans are broadcast, a few values a group, never the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Quantiles are taken at steps of 1 / STEPS and are off by a tenth of a step at most, so a cut's span holds about three steps.
STEPS = 500


def cut_rows(df: DataFrame, groups: Sequence[str], value: str, tie: str, positions: Callable[[Column], Column]) -> DataFrame:
    """Per group, value and tie of the rows at the given positions (from 1) by ``value``, then ``tie``: ``groups, cuts``.

    ``positions`` gives an array of positions for a group's size, in ascending order; those outside of 1 to the size are left out.
    Both columns are numbers; a null value comes first. Ties must differ within a group.
    """
    groups = list(groups)
    rows = df.select(*groups, F.col(value).alias("value"), F.col(tie).alias("tie"))
    nulls = rows.groupBy(*groups).agg(F.count("*").alias("size"), F.count_if(F.col("value").isNull()).alias("nulls"))
    wanted = nulls.select(*groups, "nulls", F.posexplode(F.filter(positions(F.col("size")), lambda p: p.between(1, F.col("size")))).alias("cut", "position"))
    filled = F.col("position") > F.col("nulls")
    among = wanted.select(*groups, "cut", filled.alias("filled"), (F.col("position") - F.when(filled, F.col("nulls")).otherwise(0)).alias("position"))
    by_value = _nth(rows.where("value IS NOT NULL"), groups, "value", among.where("filled").drop("filled"))
    tied = by_value.unionByName(among.where("NOT filled").select(*groups, "cut", F.lit(None).cast(dict(rows.dtypes)["value"]).alias("found"), "position"))
    keys = [*groups, "cut"]
    same = rows.join(F.broadcast(tied), groups).where(F.col("value").eqNullSafe(F.col("found"))).select(*keys, "tie")
    by_tie = _nth(same, keys, "tie", tied.select(*keys, "position"))
    found = tied.select(*keys, F.col("found").alias("value")).join(by_tie.select(*keys, F.col("found").alias("tie")), keys)
    return found.groupBy(*groups).agg(F.array_sort(F.collect_list(F.struct("cut", "value", "tie"))).alias("cuts"))


def _nth(rows: DataFrame, keys: list[str], column: str, wanted: DataFrame) -> DataFrame:
    """The value at each wanted position of a group (``found``), and the position left among the rows that have it."""
    v = F.col(column)
    summary = rows.groupBy(*keys).agg(F.percentile_approx(v, [i / STEPS for i in range(STEPS + 1)], 10 * STEPS).alias("steps"),
                                      F.min(v).alias("least"), F.max(v).alias("most"), F.count("*").alias("size"))
    step = F.floor(F.col("position") * STEPS / F.col("size")).cast("int")
    spans = wanted.join(summary, keys).select(
        *wanted.columns, *[F.when(inside, _wider(F.element_at("steps", at + 1), sign)).otherwise(F.col(end)).alias(end) for end, at, inside, sign in (
            ("least", step - 1, step >= 1, -1), ("most", step + 2, step + 2 <= STEPS, 1))])
    # All rows below the span count as one value.
    counts = rows.join(F.broadcast(spans), keys).where(v <= F.col("most")).groupBy(*wanted.columns, F.when(v >= F.col("least"), v).alias("found")).agg(F.count("*").alias("rows"))
    reached = F.sum("rows").over(Window.partitionBy(*wanted.columns).orderBy(F.col("found").asc_nulls_first()))
    here = counts.withColumn("reached", reached).where("reached >= position AND reached - rows < position")
    return here.select(*[c for c in wanted.columns if c != "position"], "found", (F.col("position") - F.col("reached") + F.col("rows")).alias("position"))


def _wider(bound: Column, sign: int) -> Column:
    """A bound moved outwards by more than what the summary's floating-point numbers can lose."""
    return bound.cast("decimal(38,4)") + sign * (F.abs(bound.cast("decimal(38,4)")) * F.lit(2.0 ** -50).cast("decimal(38,18)")).cast("decimal(38,4)") + F.lit(sign)


def bucket(value: Column, tie: Column, cuts: Column) -> Column:
    """Number of a row's bucket from 1: how many of the ``cuts``, each the last row of a bucket, it lies beyond."""
    def beyond(cut: Column) -> Column:
        after = F.when(value.isNull(), False).when(cut["value"].isNull(), True).otherwise(value > cut["value"])
        return after | (value.eqNullSafe(cut["value"]) & (tie > cut["tie"]))
    return (F.size(F.filter(cuts, beyond)) + 1).cast("int")


def ntile_ends(buckets: int) -> Callable[[Column], Column]:
    """Positions of the last row of each bucket but the last; sizes differ by at most one, the larger first."""
    return lambda size: F.array(*[(F.floor(size / buckets) * k + F.least(size % buckets, F.lit(k))).cast("long") for k in range(1, buckets)])
