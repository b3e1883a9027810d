"""Dashboard result tables over the views: KPIs, measures, distributions, trends and risk lists.

These are the aggregates behind the executive, supplier, route, customer and
risk dashboards. Slicers become optional filter arguments. Top-k lists keep a
limit because ranking is the feature; everything else runs over whole views.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numeric import exact_avg, ratio, round_to
from orderlake.plans.marts import _month, in_months
from orderlake.plans.warehouse import Warehouse

# Display order of the supplier tiers.
TIER_ORDER = {"platinum": 1, "gold": 2, "silver": 3, "bronze": 4}


def _null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def executive_kpis(scorecard: DataFrame, live: DataFrame, months: Sequence[dt.date] | None = None) -> DataFrame:
    """One row: mean supplier on-time rate and margin, active suppliers, high-risk orders."""
    sc = in_months(scorecard, months).select(
        F.col("on_time_rate").cast("double").alias("_rate"), F.col("avg_profit_margin").cast("double").alias("_m"),
        "supplier_id", _null("int").alias("_high"))
    lv = in_months(live, months).select(
        _null("double").alias("_rate"), _null("double").alias("_m"), _null("bigint").alias("supplier_id"),
        (F.col("risk_band") == "High").cast("int").alias("_high"))
    return sc.unionByName(lv).agg(
        F.avg("_rate").alias("avg_on_time_rate"), F.avg("_m").alias("avg_profit_margin"),
        F.count_distinct("supplier_id").cast("long").alias("active_suppliers"),
        F.coalesce(F.sum("_high"), F.lit(0)).cast("long").alias("high_risk_orders"))


def dashboard_measures(scorecard: DataFrame, routes: DataFrame, live: DataFrame) -> DataFrame:
    """Per month: volume-weighted on-time and late rates, high-risk orders, mean supplier score."""
    sc = scorecard.select("report_month", F.col("on_time_deliveries").alias("_sc_on"),
                          F.col("total_orders").alias("_sc_total"), F.col("composite_score").alias("_score"),
                          _null("bigint").alias("_rt_late"), _null("bigint").alias("_rt_total"),
                          _null("int").alias("_high"))
    rt = routes.select("report_month", _null("bigint").alias("_sc_on"), _null("bigint").alias("_sc_total"),
                       _null("decimal(5,2)").alias("_score"), F.col("late_orders").alias("_rt_late"),
                       F.col("total_orders").alias("_rt_total"), _null("int").alias("_high"))
    lv = live.select("report_month", _null("bigint").alias("_sc_on"), _null("bigint").alias("_sc_total"),
                     _null("decimal(5,2)").alias("_score"), _null("bigint").alias("_rt_late"),
                     _null("bigint").alias("_rt_total"), (F.col("risk_band") == "High").cast("int").alias("_high"))
    agg = sc.unionByName(rt).unionByName(lv).groupBy("report_month").agg(
        F.sum("_sc_on").alias("_on"), F.sum("_sc_total").alias("_st"), F.sum("_rt_late").alias("_late"),
        F.sum("_rt_total").alias("_rt"), F.sum("_high").alias("_h"), F.avg(F.col("_score").cast("double")).alias(
            "avg_composite_score"))

    def weighted(num: str, den: str) -> Column:
        return F.when(F.coalesce(F.col(den), F.lit(0)) == 0, F.lit(0.0)).otherwise(
            F.col(num).cast("double") / F.col(den).cast("double"))

    return agg.select("report_month", weighted("_on", "_st").alias("weighted_on_time_rate"),
                      weighted("_late", "_rt").alias("weighted_late_rate"),
                      F.coalesce(F.col("_h"), F.lit(0)).cast("long").alias("high_risk_orders"),
                      "avg_composite_score")


def tier_distribution(scorecard: DataFrame) -> DataFrame:
    """Suppliers and mean score per month and tier, with a display order (platinum first)."""
    order = None
    for tier, pos in TIER_ORDER.items():
        c = F.col("performance_tier") == tier
        order = F.when(c, pos) if order is None else order.when(c, pos)
    return scorecard.groupBy("report_month", "performance_tier").agg(
        F.count_distinct("supplier_id").cast("long").alias("suppliers"),
        F.avg(F.col("composite_score").cast("double")).alias("avg_score")).withColumn(
        "tier_order", order.otherwise(5).cast("int"))


def top_supplier_trend(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """Score history of the ``k`` best suppliers of the latest month."""
    latest_month = scorecard.agg(F.max("report_month")).scalar()
    latest = scorecard.where(F.col("report_month") == latest_month)
    w = Window.partitionBy("report_month").orderBy(F.col("composite_score").desc_nulls_last(),
                                                   F.col("supplier_id").asc())
    top = latest.withColumn("series_rank", F.row_number().over(w).cast("int")).where(
        F.col("series_rank") <= k).select("supplier_id", "series_rank")
    return scorecard.join(top, "supplier_id").select(
        "supplier_id", "report_month", "series_rank", "composite_score", "score_delta", "trend")


def top_score_movers(scorecard: DataFrame, month: dt.date | None = None, k: int = 10) -> DataFrame:
    """The ``k`` suppliers whose score changed most (either way) in ``month`` (default latest)."""
    target = F.lit(month) if month is not None else scorecard.agg(F.max("report_month")).scalar()
    rows = scorecard.where(F.col("report_month") == target)
    w = Window.partitionBy("report_month").orderBy(F.abs(F.col("score_delta")).desc_nulls_last(),
                                                   F.col("supplier_id").asc())
    return rows.withColumn("mover_rank", F.row_number().over(w).cast("int")).where(
        F.col("mover_rank") <= k).select("supplier_id", "mover_rank", "supplier_name", "composite_score",
                                         "prev_score", "score_delta", "trend")


def late_rate_trend(routes: DataFrame) -> DataFrame:
    """Monthly share of late shipments over all routes."""
    agg = routes.groupBy("report_month").agg(
        F.sum("total_orders").cast("long").alias("shipments"), F.sum("late_orders").cast("long").alias("late"),
        F.sum("on_time_orders").cast("long").alias("on_time"))
    return agg.withColumn("late_rate", F.coalesce(round_to(ratio(F.col("late"), F.col("shipments")), 8, 4),
                                                  F.lit(0).cast("decimal(8,4)")))


def riskiest_routes(routes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` routes with the highest late rate per month."""
    w = Window.partitionBy("report_month").orderBy(
        F.col("late_delivery_rate").desc_nulls_last(), F.col("total_orders").desc_nulls_last(),
        F.col("route_key").asc_nulls_first(), F.col("order_country").asc_nulls_first(),
        F.col("order_state").asc_nulls_first(), F.col("order_city").asc_nulls_first())
    return routes.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= k).select(
        "report_month", "position", "route_key", "order_country", "order_state", "order_city", "total_orders",
        "late_orders", "late_delivery_rate", "avg_delivery_delay_days")


def route_comparison(wh: Warehouse, routes: DataFrame) -> DataFrame:
    """Mode x region x month: shipments, late share, mean delay and mean route efficiency."""
    s = _month(wh.fct_shipments.where(F.col("shipping_mode_key").isNotNull()))
    modes = wh.dim_shipping_mode.select("shipping_mode_key", "shipping_mode_name")
    geo = wh.dim_geography.select("geography_key", "order_region")
    s = s.join(F.broadcast(modes), "shipping_mode_key").join(geo, "geography_key")
    keys = ["shipping_mode_name", "order_region", "report_month"]
    agg = s.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("long").alias("shipments"),
        F.count_if(F.col("is_late_flag") == 1).cast("long").alias("late"),
        exact_avg(F.col("delivery_delay_days")).alias("_delay"))
    eff = routes.groupBy(*[F.col(k).alias(f"_e_{k}") for k in keys]).agg(
        exact_avg(F.col("efficiency_score")).alias("_eff"))
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_e_{k}"))
        cond = c if cond is None else cond & c
    out = agg.join(eff, cond, "left").select(*keys, "shipments", "late", "_delay", "_eff")
    return out.select(*keys, "shipments", "late",
                      round_to(ratio(F.col("late"), F.col("shipments")), 8, 4).alias("late_rate"),
                      round_to(F.col("_delay"), 8, 2).alias("avg_delay_days"),
                      round_to(F.col("_eff"), 8, 4).alias("avg_efficiency"))


def segment_summary(rfm: DataFrame, customer_mart: DataFrame) -> DataFrame:
    """Customers, revenue, orders and late rate per month, RFM segment and customer segment."""
    j = rfm.select("customer_id", "report_month", "rfm_segment", "customer_segment", "total_revenue",
                   "segment_priority").join(
        customer_mart.select("customer_id", "report_month", "total_orders", "late_delivery_count"),
        ["customer_id", "report_month"])
    agg = j.groupBy("report_month", "rfm_segment", "customer_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum("total_revenue").cast("decimal(25,2)").alias("revenue"),
        F.sum("total_orders").cast("long").alias("orders"),
        F.sum("late_delivery_count").alias("_late"),
        F.avg("segment_priority").alias("avg_priority"))
    return agg.select("report_month", "rfm_segment", "customer_segment", "customers", "revenue", "orders",
                      round_to(ratio(F.col("_late"), F.col("orders")), 8, 4).alias("late_rate"), "avg_priority")


def risk_heatmap(live: DataFrame, risk_mart: DataFrame, routes: DataFrame) -> DataFrame:
    """Mean predicted risk by mode, region and month beside the routes' observed late rate."""
    regions = risk_mart.select("order_id", "order_region").dropDuplicates(["order_id"])
    risk = live.where(F.col("shipping_mode").isNotNull()).join(regions, "order_id", "left").select(
        "shipping_mode", "order_region", "report_month", F.lit(1).alias("_o"),
        F.col("predicted_risk_score").cast("double").alias("_s"), (F.col("risk_band") == "High").cast("int").alias(
            "_h"), _null("bigint").alias("_rs"), _null("bigint").alias("_rl"))
    route = routes.select(F.col("shipping_mode_name").alias("shipping_mode"), "order_region", "report_month",
                          _null("int").alias("_o"), _null("double").alias("_s"), _null("int").alias("_h"),
                          F.col("total_orders").alias("_rs"), F.col("late_orders").alias("_rl"))
    agg = risk.unionByName(route).groupBy("shipping_mode", "order_region", "report_month").agg(
        F.coalesce(F.sum("_o"), F.lit(0)).cast("long").alias("orders"), F.avg("_s").alias("avg_risk_score"),
        F.coalesce(F.sum("_h"), F.lit(0)).cast("long").alias("high_risk"),
        F.coalesce(F.sum("_rs"), F.lit(0)).cast("long").alias("route_shipments"),
        F.coalesce(F.sum("_rl"), F.lit(0)).cast("long").alias("route_late"))
    return agg.withColumn("route_late_rate", F.when(F.col("route_shipments") > 0, F.col("route_late").cast(
        "double") / F.col("route_shipments").cast("double")))


def risk_breakdown(live: DataFrame) -> DataFrame:
    """Orders per month, risk band and driver, with shares of the month."""
    cells = live.groupBy("report_month", "risk_band", "risk_driver").agg(F.count(F.lit(1)).alias("orders"))
    month = Window.partitionBy("report_month")
    total = F.sum("orders").over(month)
    high = F.sum(F.when(F.col("risk_band") == "High", F.col("orders")).otherwise(0)).over(month)
    return cells.select("report_month", "risk_band", "risk_driver", F.col("orders").cast("long"),
                        (F.col("orders") / total).cast("double").alias("share"),
                        (high / total).cast("double").alias("high_share_of_month"))


def at_risk_orders(live: DataFrame, risk_mart: DataFrame, items: DataFrame, month: dt.date | None = None,
                   shipping_mode: str | None = None, order_region: str | None = None,
                   supplier_id: int | None = None) -> DataFrame:
    """High-risk orders, optionally filtered by month, mode, region or supplier."""
    regions = risk_mart.select("order_id", "order_region").dropDuplicates(["order_id"])
    rows = live.where(F.col("risk_band") == "High").join(regions, "order_id", "left")
    if month is not None:
        rows = rows.where(F.col("report_month") == F.lit(month))
    if shipping_mode is not None:
        rows = rows.where(F.col("shipping_mode") == shipping_mode)
    if order_region is not None:
        rows = rows.where(F.col("order_region") == order_region)
    if supplier_id is not None:
        rows = rows.join(items.where(F.col("supplier_id") == supplier_id).select("order_id"), "order_id",
                         "left_semi")
    return rows.select("order_id", "report_month", "shipping_mode", "order_region", "customer_segment",
                       "order_item_quantity", "predicted_risk_score", "risk_driver", "days_overdue")


def risk_score_histogram(scored: DataFrame, n: int = 10) -> DataFrame:
    """Scores in ``n`` equal-width, left-closed bins over 0..1 (1.0 falls in the last bin)."""
    s = scored.where(F.col("predicted_risk_score").isNotNull())
    binned = s.select(F.least(F.floor(F.col("predicted_risk_score") * n) + 1, F.lit(n)).cast("int").alias("bin"),
                      F.col("predicted_is_late"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("orders"),
                                       F.count_if(F.col("predicted_is_late") == 1).alias("predicted_late"))
    bins = scored.sparkSession.range(1, n + 1).select(F.col("id").cast("int").alias("bin"))
    return bins.join(counts, "bin", "left").select(
        "bin", ((F.col("bin") - 1) / n).cast("double").alias("lower"), (F.col("bin") / n).cast("double").alias(
            "upper"), F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("predicted_late", F.lit(0)).cast("long").alias("predicted_late"))


def risk_score_summary(scored: DataFrame) -> DataFrame:
    """One row: orders, scored orders, mean score, predicted and actual late, model versions."""
    return scored.agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count("predicted_risk_score").cast("long").alias("scored"),
        F.avg(F.col("predicted_risk_score").cast("double")).alias("avg_score"),
        F.count_if(F.col("predicted_is_late") == 1).cast("long").alias("predicted_late"),
        F.count_if(F.col("actual_is_late") == 1).cast("long").alias("actual_late"),
        F.count_distinct("model_version").cast("long").alias("model_versions"),
        F.max("prediction_ts").alias("latest_prediction"))


def supplier_score_matrix(scorecard: DataFrame) -> DataFrame:
    """Supplier x month matrix of composite scores: one row per supplier, one column per month.

    The month columns are the scorecard's distinct report months (``yyyy-MM``),
    listed explicitly so the pivot needs no extra pass to discover them; the
    list is bounded by the calendar, not by the data volume.
    """
    labelled = scorecard.withColumn("_month", F.date_format("report_month", "yyyy-MM"))
    months = [r[0] for r in labelled.select("_month").distinct().orderBy("_month").collect()]
    names = scorecard.groupBy("supplier_id").agg(F.max_by("supplier_name", "report_month").alias("supplier_name"))
    matrix = labelled.groupBy("supplier_id").pivot("_month", months).agg(F.first("composite_score"))
    return names.join(matrix, "supplier_id")


TIER_LEVEL = {"bronze": 1, "silver": 2, "gold": 3, "platinum": 4}


def supplier_tier_changes(suppliers: DataFrame) -> DataFrame:
    """Every new version of a supplier after its first: previous and new tier, score and on-time rate.

    ``direction`` is ``up`` or ``down`` when the tier level moves, else
    ``same`` (a score or rate change within the tier). Reads the versioned
    supplier dimension, one window per supplier over its versions.
    """
    level = None
    for tier, n in TIER_LEVEL.items():
        c = F.col("performance_tier") == tier
        level = F.when(c, n) if level is None else level.when(c, n)
    w = Window.partitionBy("supplier_id").orderBy("effective_from", "supplier_key")
    v = suppliers.withColumn("_level", level).select(
        "supplier_id", "supplier_key", "supplier_name", "effective_from", "performance_tier", "composite_score",
        "on_time_rate", "_level",
        F.lag("performance_tier").over(w).alias("previous_tier"),
        F.lag("composite_score").over(w).alias("previous_score"),
        F.lag("on_time_rate").over(w).alias("previous_on_time_rate"),
        F.lag("_level").over(w).alias("_previous_level"),
        F.row_number().over(w).alias("_version"))
    direction = (F.when(F.col("_level") > F.col("_previous_level"), "up")
                 .when(F.col("_level") < F.col("_previous_level"), "down").otherwise("same"))
    return v.where(F.col("_version") > 1).select(
        "supplier_id", "supplier_key", "supplier_name", F.col("effective_from").alias("changed_on"),
        "previous_tier", F.col("performance_tier").alias("new_tier"), "previous_score",
        F.col("composite_score").alias("new_score"), "previous_on_time_rate",
        F.col("on_time_rate").alias("new_on_time_rate"), direction.alias("direction"))


def customer_churn_months(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month and customer segment: active customers, how many order again next month, how many not.

    A customer is active in a month with at least one fact order; it is retained
    when it also orders in the following month and churned otherwise. The data's
    last month has no following month, so it reports no churn. Each customer's
    active months are ordered in one window (bounded by the calendar).
    """
    months = _month(orders.where(F.col("customer_id").isNotNull())).select("customer_id", "report_month").distinct()
    last = months.agg(F.max("report_month")).scalar()
    w = Window.partitionBy("customer_id").orderBy("report_month")
    flagged = months.withColumn("_next", F.lead("report_month").over(w)).withColumn(
        "_retained", F.col("_next") == F.add_months(F.col("report_month"), 1))
    segment = customers.where(F.col("is_current") == 1).groupBy("customer_id").agg(
        F.max_by("customer_segment", "customer_key").alias("customer_segment"))
    per = flagged.join(segment, "customer_id", "left").groupBy("report_month", "customer_segment").agg(
        F.count(F.lit(1)).cast("long").alias("active_customers"),
        F.count_if(F.col("_retained")).cast("long").alias("retained_customers"))
    final = F.col("report_month") == last
    churned = F.when(final, F.lit(None).cast("long")).otherwise(F.col("active_customers") - F.col("retained_customers"))
    return per.select(
        "report_month", "customer_segment", "active_customers",
        F.when(final, F.lit(None).cast("long")).otherwise(F.col("retained_customers")).alias("retained_customers"),
        churned.alias("churned_customers"),
        round_to(ratio(churned, F.col("active_customers")), 8, 4).alias("churn_rate"))
