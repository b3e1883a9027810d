"""Integrity checks and point-in-time lookups on the versioned customer dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.hashing import row_hash
from orderlake.operators.dedup import keep_one
from orderlake.plans.staging import CUSTOMER_TRACKED

FAR_FUTURE = dt.date(9999, 12, 31)


def customer_dimension_integrity(versions: DataFrame) -> DataFrame:
    """Customers whose history breaks the dimension's rules, one row per customer and problem."""
    to = F.coalesce(F.col("effective_to"), F.lit(FAR_FUTURE))
    # An interval that ends before it starts covers no day.
    to = F.when(F.col("effective_from") <= to, to)
    earlier = Window.partitionBy("customer_id").orderBy("effective_from", "customer_key").rowsBetween(
        Window.unboundedPreceding, -1)
    v = versions.withColumns({
        "_overlap": to.isNotNull() & (F.col("effective_from") <= F.max(to).over(earlier)),
        "_open_closed": ((F.col("is_current") == 1) & F.col("effective_to").isNotNull())
        | ((F.col("is_current") == 0) & F.col("effective_to").isNull()),
        "_bad": F.col("effective_to") < F.col("effective_from"),
        "_stale": F.col("row_hash") != row_hash(*[F.col(c) for c in CUSTOMER_TRACKED]),
    })
    per = v.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("versions"),
        F.count_if(F.col("is_current") == 1).alias("_current"),
        F.max(F.coalesce("_open_closed", F.lit(False))).alias("open_closed"),
        F.max(F.coalesce("_bad", F.lit(False))).alias("bad_interval"),
        F.max(F.coalesce("_overlap", F.lit(False))).alias("overlap"),
        F.max(F.coalesce("_stale", F.lit(False))).alias("hash_mismatch"))
    flags = F.array(
        F.when(F.col("_current") >= 2, F.lit("multiple_current")),
        F.when(F.col("_current") == 0, F.lit("no_current")),
        F.when(F.col("open_closed"), F.lit("open_closed")),
        F.when(F.col("bad_interval"), F.lit("bad_interval")),
        F.when(F.col("overlap"), F.lit("overlap")),
        F.when(F.col("hash_mismatch"), F.lit("hash_mismatch")))
    return per.select("customer_id", F.explode(F.array_compact(flags)).alias("problem"), "versions")


def as_of_customer_lookup(orders_with_seq: DataFrame, versions: DataFrame) -> DataFrame:
    """Each order with the customer version in effect on its order date (latest start if several).

    Versions and distinct (customer, order day) pairs are merged into one ordered list per
    customer, and the last version begun is carried forward, so the work is linear in both, whatever a bulk
    customer orders. Only where that version has ended while an earlier one still runs, which a sound
    dimension never has, the day is compared with all of the customer's versions.
    """
    o = orders_with_seq.where(F.col("order_date").isNotNull() & F.col("order_customer_id").isNotNull())
    first = keep_one(o, ["order_id"], [F.col("batch_seq")]).select(
        "order_id", F.col("order_customer_id").alias("customer_id"), "order_date",
        F.to_date("order_date").alias("_day"))
    until = F.coalesce("effective_to", F.lit(FAR_FUTURE))
    v = versions.where(F.col("effective_from") <= until).select("customer_id", F.struct(
        F.col("effective_from").alias("version_from"), "customer_key", until.alias("until"), "customer_segment", "customer_city").alias("version"))
    days = first.select("customer_id", "_day").distinct()
    listed = v.select("customer_id", F.col("version.version_from").alias("_day"), "version").unionByName(days, allowMissingColumns=True)
    so_far = Window.partitionBy("customer_id").orderBy("_day", F.col("version").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = listed.select("customer_id", "_day", F.col("version").isNull().alias("_asked"), F.last("version", ignorenulls=True).over(so_far).alias("version"),
                            F.max("version.until").over(so_far).alias("_reach")).where("_asked")
    runs_on = F.col("version.until") >= F.col("_day")
    overlapped = F.coalesce(~runs_on & (F.col("_reach") >= F.col("_day")), F.lit(False))
    found = carried.where(~overlapped & runs_on).select("customer_id", "_day", "version")
    rest = carried.where(overlapped).select("customer_id", "_day").join(v, "customer_id").where(
        F.col("_day").between(F.col("version.version_from"), F.col("version.until"))).groupBy("customer_id", "_day").agg(F.max("version").alias("version"))
    return first.join(found.unionByName(rest), ["customer_id", "_day"], "left").select(
        "order_id", "customer_id", "order_date", "version.version_from", "version.customer_segment", "version.customer_city")
