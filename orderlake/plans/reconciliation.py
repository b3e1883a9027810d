"""Where stored facts and marts have drifted from the feed or from each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import date_key, month_of_key
from orderlake.operators.dedup import keep_one
from orderlake.plans.warehouse import Warehouse

WATCHED = ["order_status", "delivery_status", "days_for_shipping_real", "is_late_flag"]


#: What makes a fact stale, and what a correction then takes from the order's newest row.
WATCHED_BY = {"fct_orders": WATCHED, "fct_shipments": WATCHED[1:]}
OUTCOME = ["delivery_status", "late_delivery_risk", "days_for_shipping_real", "days_for_shipment_scheduled", "delivery_delay_days", "is_late_flag",
           "shipping_date_key"]
CORRECTED = {"fct_orders": ["order_status", *OUTCOME], "fct_shipments": OUTCOME}


def latest_orders(wh: Warehouse) -> DataFrame:
    """Each order's newest staged row."""
    return keep_one(wh.orders, ["order_id"], [F.col("batch_seq").desc()])


def with_latest(table: str, facts: DataFrame, latest: DataFrame) -> DataFrame:
    """Order or shipment facts as their newest rows have them; ``stale`` tells which changed, ``was_late`` the flag before.

    ``latest`` is ``latest_orders``. All other columns stay, so a fact keeps its month and its keys.
    """
    newest = latest.where("order_id IS NOT NULL").withColumn("shipping_date_key", date_key(F.col("shipping_date"))).select(
        F.col("order_id").alias("_order"), F.struct(*CORRECTED["fct_orders"]).alias("_new"))
    differs = reduce(Column.__or__, [~F.col(c).eqNullSafe(F.col(f"_new.{c}")) for c in WATCHED_BY[table]])
    stale = F.col("_new").isNotNull() & differs
    marked = facts.join(newest, F.col("order_id") == F.col("_order"), "left").withColumns({"stale": stale, "was_late": F.col("is_late_flag")})
    return marked.withColumns({c: F.when(F.col("stale"), F.col(f"_new.{c}")).otherwise(F.col(c)) for c in CORRECTED[table]}).drop("_order", "_new")


def stale_order_facts(wh: Warehouse) -> DataFrame:
    """Order facts whose newest staged row has another status or delivery outcome, with the columns that differ."""
    facts = wh.fct_orders.where("order_id IS NOT NULL").select(
        "order_id", F.col("load_batch_id").alias("loaded_batch_id"), *[F.col(c).alias(f"_old_{c}") for c in WATCHED])
    latest = latest_orders(wh).select("order_id", F.col("load_batch_id").alias("latest_batch_id"), *WATCHED)
    differing = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in WATCHED]))
    return facts.join(latest, "order_id").withColumn("changed_fields", F.concat_ws(",", differing)).where("changed_fields <> ''").select(
        "order_id", "loaded_batch_id", "latest_batch_id", "changed_fields", F.col("_old_order_status").alias("loaded_status"),
        F.col("order_status").alias("latest_status"), F.col("_old_is_late_flag").alias("loaded_is_late"),
        F.col("is_late_flag").alias("latest_is_late"))


def reconcile_marts(wh: Warehouse, marts: dict[str, DataFrame]) -> DataFrame:
    """Orders, shipments and revenue of each month as the facts and each mart have them, side by side."""
    rows, money = "bigint", "decimal(25,2)"
    one = F.lit(1)
    sources: list[tuple[str, str, DataFrame, Column]] = [
        ("orders", rows, wh.fct_orders, one),
        ("customer_mart_orders", rows, marts["mart_customer_segment_value"], F.col("total_orders")),
        ("risk_mart_orders", rows, marts["mart_late_delivery_risk"], one),
        ("shipments", rows, wh.fct_shipments, one),
        ("route_mart_shipments", rows, marts["mart_route_efficiency"], F.col("total_shipments")),
        ("line_revenue", money, wh.fct_order_items, F.col("order_item_total")),
        ("supplier_mart_revenue", money, marts["mart_supplier_performance"], F.col("total_revenue")),
        ("product_mart_revenue", money, marts["mart_inventory_velocity"], F.col("total_revenue")),
    ]
    found = None
    for name, kind, table, value in sources:
        month = F.col("report_month") if "report_month" in table.columns else month_of_key(F.col("order_date_key"))
        sums = table.groupBy(month.alias("report_month")).agg(F.sum(value).cast(kind).alias(name))
        found = sums if found is None else found.unionByName(sums, allowMissingColumns=True)
    return found.groupBy("report_month").agg(*[
        F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name) for name, kind, _, _ in sources])
