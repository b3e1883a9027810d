"""Reporting views over the marts: ranks, labels, colours and trends.

Ranks use ``rank()`` (ties share a rank and leave gaps, NULL last) within the
report month; the windows are partitioned by month and small grouping keys,
over mart rows rather than facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.numeric import exact, exact_avg, ratio, round_to
from orderlake.plans.marts import _month
from orderlake.plans.warehouse import Warehouse

# Display colours of the supplier tiers.
TIER_COLORS = {"platinum": "#1A73E8", "gold": "#FBBC04", "silver": "#9AA0A6"}
TIER_OTHER_COLOR = "#D93025"
# Display colours of the velocity tiers.
VELOCITY_COLORS = {"fast": "#137333", "medium": "#E37400", "slow": "#C5221F"}
VELOCITY_OTHER_COLOR = "#5F6368"
# Display colours of the risk bands.
RISK_COLORS = {"High": "#C5221F", "Medium": "#E37400", "Low": "#137333"}

# Separator between mode and region in a route name: space, U+203A, space.
ROUTE_SEPARATOR = " › "


def _color(c: Column, palette: dict[str, str], other: str | None) -> Column:
    expr = None
    for value, color in palette.items():
        expr = F.when(c == value, color) if expr is None else expr.when(c == value, color)
    return expr.otherwise(F.lit(other)) if other is not None else expr


def supplier_scorecard(mart: DataFrame) -> DataFrame:
    """Ranked supplier scorecard with tier colour, previous score, change and trend."""
    by_month = Window.partitionBy("report_month").orderBy(F.col("composite_score").desc_nulls_last())
    history = Window.partitionBy("supplier_id").orderBy("report_month")
    score = F.col("composite_score")
    prev = F.col("prev_score")
    trend = (F.when(prev.isNull(), "new").when(score > prev + exact("0.02"), "improving")
             .when(score < prev - exact("0.02"), "declining").otherwise("stable"))
    out = mart.withColumns({
        "tier_rank": F.rank().over(by_month).cast("int"),
        "prev_score": F.lag("composite_score").over(history),
    })
    return out.select(
        "supplier_id", "report_month", "supplier_name", "performance_tier", "composite_score", "total_orders",
        "on_time_rate", F.col("on_time_orders").alias("on_time_deliveries"),
        F.col("late_orders").alias("late_deliveries"), "volume_score", "avg_profit_margin", "total_revenue",
        "tier_rank", _color(F.col("performance_tier"), TIER_COLORS, TIER_OTHER_COLOR).alias("tier_color"),
        "prev_score", round_to(score - F.coalesce(prev, score), 8, 4).alias("score_delta"),
        trend.alias("trend"))


def route_efficiency_view(wh: Warehouse, routes: DataFrame) -> DataFrame:
    """Labelled routes: name, efficiency label, delay band, late rate and its rank, profit per order.

    ``routes`` is the route mart with its mode and geography keys, so the
    profit per order is joined on keys rather than on names.
    """
    ship = _month(wh.fct_shipments.where(F.col("shipping_mode_key").isNotNull())).select(
        "order_id", "shipping_mode_key", "geography_key", "report_month")
    profit = ship.join(wh.fct_orders.select("order_id", "order_profit"), "order_id").groupBy(
        "shipping_mode_key", "geography_key", "report_month").agg(exact_avg(F.col("order_profit")).alias("_profit"))
    r = routes.join(profit, ["shipping_mode_key", "geography_key", "report_month"], "left")
    late_rate = round_to(ratio(F.col("late_shipments"), F.col("total_shipments")), 8, 4)
    r = r.withColumn("late_delivery_rate", late_rate)
    eff, delay = F.col("efficiency_score"), F.col("avg_delay_days")
    label = (F.when(eff >= 0.80, "High").when(eff >= 0.60, "Medium").when(eff >= 0.40, "Low")
             .otherwise("Critical"))
    band = (F.when(delay < 0, "Early").when(delay <= 1, "On-Time").when(delay <= 3, "At-Risk")
            .otherwise("Critical"))
    month = Window.partitionBy("report_month")
    return r.select(
        "shipping_mode_name", "order_region", "order_country", "order_state", "order_city", "report_month",
        F.concat(F.col("shipping_mode_name"), F.lit(ROUTE_SEPARATOR), F.col("order_region")).alias("route_key"),
        F.col("total_shipments").alias("total_orders"), F.col("late_shipments").alias("late_orders"),
        F.col("on_time_shipments").alias("on_time_orders"), "late_delivery_rate",
        F.col("avg_delay_days").alias("avg_delivery_delay_days"),
        F.col("avg_days_scheduled").alias("avg_scheduled_days"),
        round_to(F.col("_profit"), 12, 2).alias("avg_profit_per_order"), "efficiency_score",
        label.alias("efficiency_label"), band.alias("delay_band"),
        F.rank().over(month.orderBy(F.col("late_delivery_rate").desc_nulls_last())).cast("int").alias(
            "late_rate_rank"),
        F.count(F.lit(1)).over(month).cast("long").alias("routes_in_month"))


def customer_rfm_segments(mart: DataFrame) -> DataFrame:
    """Named RFM segment, priority and lifetime-value band per customer-month."""
    score = F.col("rfm_score")
    r = F.substring(score, 1, 1).cast("int")
    f = F.substring(score, 2, 1).cast("int")
    m = F.substring(score, 3, 1).cast("int")
    # (condition, segment, priority), first match wins.
    rules = [
        ((r >= 4) & (f >= 4) & (m >= 4), "Champions", 1),
        ((r >= 3) & (f >= 3), "Loyal Customers", 2),
        ((r >= 4) & (f <= 2), "Recent Customers", 4),
        ((r >= 3) & (m >= 3), "Potential Loyalists", 3),
        ((r <= 2) & (f >= 3) & (m >= 3), "At Risk", 6),
        ((r <= 2) & (f >= 4), "Cannot Lose Them", 5),
        ((r <= 2) & (f <= 2), "Hibernating", 8),
    ]
    seg, prio = None, None
    for cond, name, p in rules:
        seg = F.when(cond, name) if seg is None else seg.when(cond, name)
        prio = F.when(cond, p) if prio is None else prio.when(cond, p)
    seg, prio = seg.otherwise("Needs Attention"), prio.otherwise(7)
    mv = F.col("monetary_value")
    clv = (F.when(mv >= 10000, "Platinum").when(mv >= 5000, "Gold").when(mv >= 1000, "Silver")
           .otherwise("Bronze"))
    return mart.select(
        "customer_id", "report_month", "customer_segment", "rfm_score", r.alias("r_score"), f.alias("f_score"),
        m.alias("m_score"), seg.alias("rfm_segment"), prio.cast("int").alias("segment_priority"),
        clv.alias("clv_band"), "recency_days", "frequency_count", "monetary_value", "total_revenue")


def inventory_velocity_view(mart: DataFrame) -> DataFrame:
    """Product velocity with margin, share of department units, ranks and tier colour."""
    dept = Window.partitionBy("department_id", "report_month")
    cat = Window.partitionBy("category_id", "report_month")
    return mart.select(
        "product_card_id", "report_month", "category_name", "department_name", "units_sold", "total_revenue",
        "velocity_tier",
        round_to(ratio(F.col("total_profit"), F.col("total_revenue")), 8, 4).alias("profit_margin_pct"),
        round_to(ratio(F.col("units_sold"), F.sum("units_sold").over(dept)), 8, 4).alias("dept_unit_share_pct"),
        F.rank().over(dept.orderBy(F.col("total_revenue").desc_nulls_last())).cast("int").alias(
            "revenue_rank_in_dept"),
        F.rank().over(cat.orderBy(F.col("units_sold").desc_nulls_last())).cast("int").alias(
            "units_rank_in_category"),
        _color(F.col("velocity_tier"), VELOCITY_COLORS, VELOCITY_OTHER_COLOR).alias("velocity_color"))


def risk_band(score: Column, mode: Column, quantity: Column) -> Column:
    """High/Medium/Low from the model score, or from mode and quantity rules without one."""
    return (F.when(score.isNotNull(),
                   F.when(score >= 0.70, "High").when(score >= 0.40, "Medium").otherwise("Low"))
            .when(mode.isin("Standard Class", "Second Class") & (quantity >= 3), "High")
            .when(mode == "Second Class", "Medium").otherwise("Low"))


def risk_driver(score: Column, mode: Column, scheduled: Column, quantity: Column, segment: Column) -> Column:
    """The first matching explanation of an order's risk; NULL never matches."""
    return (F.when(score >= 0.70, "ML: high predicted probability")
            .when((mode == "Standard Class") & (scheduled >= 5), "Long scheduled window")
            .when(quantity >= 5, "High quantity order")
            .when(segment == "Consumer", "Consumer segment history")
            .otherwise("No dominant driver"))


def late_delivery_risk_live(mart: DataFrame) -> DataFrame:
    """Operational risk list: one row per order (latest mart row) with band, driver, colour, overdue days."""
    latest = Window.partitionBy("order_id").orderBy(F.col("report_month").desc_nulls_last(),
                                                    F.col("prediction_ts").desc_nulls_last())
    m = mart.withColumn("_rn", F.row_number().over(latest)).where("_rn = 1").drop("_rn")
    score, mode, qty = F.col("predicted_risk_score"), F.col("shipping_mode"), F.col("order_item_quantity")
    band = risk_band(score, mode, qty)
    return m.select(
        "order_id", "report_month", "shipping_mode", "customer_segment", "order_item_quantity",
        "predicted_risk_score", band.alias("risk_band"),
        risk_driver(score, mode, F.col("days_for_shipment_scheduled"), qty, F.col("customer_segment")).alias(
            "risk_driver"),
        _color(band, RISK_COLORS, None).alias("risk_color"),
        F.coalesce(F.col("actual_delivery_delay_days"), F.lit(0)).cast("int").alias("days_overdue"),
        "actual_is_late")
