"""Exact positions and quintiles without a single-task global window.

A window with no partition (or one partition per month) sorts everything in
one task. Instead rows are range-partitioned on the grouping and ordering
columns (the partition id stored with each row), numbered inside each range
partition, and shifted by the row counts of earlier partitions. The per-partition count table has one row per range
partition and group, so it is small by construction and broadcast safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import materialize


def _num_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def row_positions(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                  out: str = "position", size_out: str | None = None) -> DataFrame:
    """Add ``out``: the 1-based position of each row in its group under ``order``.

    With ``size_out``, also add the row count of each row's group. ``order``
    must be a total order inside each group for the result to be deterministic.
    """
    n = _num_partitions(df)
    # The partition id is stamped once and stored: numbering and counting must
    # see the same assignment, which two evaluations of the exchange (each
    # coalesced on its own by adaptive execution) would not guarantee.
    ranged = materialize(df.repartitionByRange(n, *[F.col(g) for g in groups], *order).withColumn(
        "_part", F.spark_partition_id()), "ranged")
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *groups).orderBy(*order)))
    counts = ranged.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"))
    by_group = Window.partitionBy(*groups)
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(by_group.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).withColumn("_gsize", F.sum("_n").over(by_group)).drop("_n")
    joined = local.join(F.broadcast(offsets), on=["_part", *groups], how="inner")
    joined = joined.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
    if size_out:
        joined = joined.withColumn(size_out, F.col("_gsize").cast("long"))
    return joined.drop("_part", "_local", "_offset", "_gsize")


def tile(position: Column, size: Column, buckets: int) -> Column:
    """Bucket 1..buckets of a 1-based position among ``size`` rows.

    Bucket sizes differ by at most one and the larger buckets come first, the
    same rule as SQL ``ntile``.
    """
    base = F.floor(size / buckets)
    rem = size % buckets
    big = rem * (base + 1)
    return F.when(position <= big, F.floor((position - 1) / (base + 1)) + 1).otherwise(
        rem + F.floor((position - big - 1) / base) + 1).cast("int")


def quintiles(df: DataFrame, groups: Sequence[str], order: Sequence[Column], out: str) -> DataFrame:
    """Add ``out``: the ntile(5) bucket of each row within its group under ``order``."""
    pos = row_positions(df, groups, order, out="_pos", size_out="_size")
    return pos.withColumn(out, tile(F.col("_pos"), F.col("_size"), 5)).drop("_pos", "_size")


def new_keys(df: DataFrame, order: Sequence[Column], start: Column | int, out: str) -> DataFrame:
    """Distinct surrogate keys ``start + position`` following ``order`` (a total order)."""
    with_pos = row_positions(df.withColumn("_all", F.lit(0)), ["_all"], order, out="_pos")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return with_pos.withColumn(out, (start_col + F.col("_pos")).cast("long")).drop("_pos", "_all")
