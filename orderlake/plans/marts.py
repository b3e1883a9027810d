"""Monthly marts over the warehouse facts.

Each mart takes a set of report months (default: every month with a fact
order date) and computes all of them in one plan, with the month as a
grouping key, instead of one query per month. ``report_month`` is the first
day of the month of the fact's ``order_date_key``. Ratios are exact decimals,
rounded half away from zero to the stored scale; a zero denominator gives NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.dates import key_to_date, month_of_key
from orderlake.functions.numeric import exact, exact_avg, ratio, round_to
from orderlake.operators.ranking import quintiles
from orderlake.operators.selection import bucket, cut_rows, ntile_ends
from orderlake.plans.warehouse import Warehouse
from orderlake.session import materialize

MART_NAMES = ["mart_supplier_performance", "mart_route_efficiency", "mart_customer_segment_value",
              "mart_inventory_velocity", "mart_late_delivery_risk"]


def in_months(df: DataFrame, months: Sequence[dt.date] | None) -> DataFrame:
    """Keep rows of the requested report months (all when ``months`` is None).

    Facts are also filtered on their stored year and date key, so that the scan
    skips other years' partitions and row groups.
    """
    if months is None:
        return df
    if months and "order_date_key" in df.columns:
        df = df.where(F.col("order_date_key").between(_first_key(min(months)), _first_key(max(months)) + 30))
    if months and "order_year" in df.columns:
        df = df.where(F.col("order_year").isin(sorted({m.year for m in months})))
    return df.where(F.col("report_month").isin([F.lit(m) for m in months]))


def _first_key(month: dt.date) -> int:
    """Date key of a month's first day; adding 30 gives one at or after its last day."""
    return month.year * 10_000 + month.month * 100 + 1


def months_in_range(start: dt.date, end: dt.date) -> list[dt.date]:
    """Month starts from ``start``'s month up to ``end``; a reversed range is an error."""
    if start > end:
        raise ValueError(f"month range is reversed: {start} > {end}")
    out, cur = [], dt.date(start.year, start.month, 1)
    while cur <= end:
        out.append(cur)
        cur = dt.date(cur.year + cur.month // 12, cur.month % 12 + 1, 1)
    return out


def _current(dim: DataFrame, nk: str, key: str, cols: Sequence[str]) -> DataFrame:
    """Attributes of each natural key's current version (largest key if several)."""
    cur = dim.where(F.col("is_current") == 1)
    return cur.groupBy(nk).agg(*[F.max_by(c, key).alias(c) for c in cols])


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn("report_month", month_of_key(F.col("order_date_key")))


# --- supplier performance ----------------------------------------------------------------

def mart_supplier_performance(wh: Warehouse, months: Sequence[dt.date] | None = None) -> DataFrame:
    """Per supplier and month: orders, on-time rate, delay, revenue, profit, margin, composite score.

    Lines are first reduced to supplier x order, so each order counts once per
    supplier; suppliers are grouped across versions by ``supplier_id``.
    """
    items = in_months(_month(wh.fct_order_items), months).select(
        "supplier_id", "order_id", "report_month", "order_item_total", "order_item_profit")
    orders = wh.fct_orders.select("order_id", "is_late_flag", "delivery_delay_days", "profit_margin_pct")
    lines = items.join(orders, "order_id")
    per_order = lines.groupBy("supplier_id", "report_month", "order_id").agg(
        F.sum("order_item_total").alias("revenue"), F.sum("order_item_profit").alias("profit"),
        F.max("is_late_flag").alias("late"), F.max("delivery_delay_days").alias("delay"),
        F.max("profit_margin_pct").alias("margin"))
    sup = per_order.groupBy("supplier_id", "report_month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("late") == 0).alias("on_time_orders"),
        F.count_if(F.col("late") == 1).alias("late_orders"),
        exact_avg(F.col("delay")).alias("_delay"),
        F.sum("revenue").alias("_revenue"), F.sum("profit").alias("_profit"),
        exact_avg(F.col("margin")).alias("_margin"))
    month_max = sup.groupBy("report_month").agg(F.max("total_orders").alias("_max_orders"))
    sup = sup.join(month_max, "report_month").withColumns({
        "_rate": ratio(F.col("on_time_orders"), F.col("total_orders")),
        "_volume": ratio(F.col("total_orders"), F.col("_max_orders")),
    })
    score = exact("0.5") * F.col("_rate") + exact("0.3") * F.col("_margin") + exact("0.2") * F.col("_volume")
    names = _current(wh.dim_supplier, "supplier_id", "supplier_key",
                     ["supplier_name", "supplier_market", "performance_tier"])
    return sup.join(names, "supplier_id", "left").select(
        "supplier_id", "report_month", "supplier_name", "supplier_market",
        F.col("total_orders").cast("long"), F.col("on_time_orders").cast("long"),
        F.col("late_orders").cast("long"),
        round_to(F.col("_rate"), 8, 4).alias("on_time_rate"),
        round_to(F.col("_delay"), 8, 2).alias("avg_delivery_delay"),
        round_to(F.col("_revenue"), 15, 2).alias("total_revenue"),
        round_to(F.col("_profit"), 15, 2).alias("total_profit"),
        round_to(F.col("_margin"), 8, 4).alias("avg_profit_margin"),
        round_to(F.col("_volume"), 8, 4).alias("volume_score"),
        round_to(score, 5, 2).alias("composite_score"), "performance_tier")


def mart_supplier_performance_literal(wh: Warehouse, months: Sequence[dt.date] | None = None) -> DataFrame:
    """Literal supplier mart, kept for parity with earlier monthly reports.

    Lines join their order on id and date key and a supplier version only if it
    is still current; on-time and late lines are counted against distinct
    orders, so the rate can exceed 1.
    """
    items = wh.fct_order_items.select("supplier_key", "order_id", "order_date_key", "order_item_total",
                                      "order_item_profit")
    orders = wh.fct_orders.select("order_id", "order_date_key", "is_late_flag", "delivery_delay_days",
                                  "profit_margin_pct")
    current = wh.dim_supplier.where(F.col("is_current") == 1).select("supplier_key", "supplier_id",
                                                                    "performance_tier")
    lines = _month(items.join(orders, ["order_id", "order_date_key"]).join(current, "supplier_key"))
    sup = lines.groupBy("supplier_key", "report_month").agg(
        F.max("supplier_id").alias("supplier_id"), F.max("performance_tier").alias("performance_tier"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_if(F.col("is_late_flag") == 0).alias("on_time_orders"),
        F.count_if(F.col("is_late_flag") == 1).alias("late_orders"),
        exact_avg(F.col("delivery_delay_days")).alias("_delay"),
        F.sum("order_item_total").alias("_revenue"), F.sum("order_item_profit").alias("_profit"),
        exact_avg(F.col("profit_margin_pct")).alias("_margin"))
    sup = in_months(sup, months)
    month_max = sup.groupBy("report_month").agg(F.max("total_orders").alias("_max_orders"))
    sup = sup.join(month_max, "report_month").withColumn(
        "_rate", ratio(F.col("on_time_orders"), F.col("total_orders")))
    score = exact("0.5") * F.col("_rate") + exact("0.3") * F.col("_margin") + exact("0.2") * ratio(F.col("total_orders"),
                                                                        F.col("_max_orders"))
    return sup.select(
        "supplier_key", "report_month", "supplier_id", F.col("total_orders").cast("long"),
        F.col("on_time_orders").cast("long"), F.col("late_orders").cast("long"),
        round_to(F.col("_rate"), 8, 4).alias("on_time_rate"),
        round_to(F.col("_delay"), 8, 2).alias("avg_delivery_delay"),
        round_to(F.col("_revenue"), 15, 2).alias("total_revenue"),
        round_to(F.col("_profit"), 15, 2).alias("total_profit"),
        round_to(F.col("_margin"), 8, 4).alias("avg_profit_margin"),
        round_to(score, 5, 2).alias("composite_score"), "performance_tier")


# --- route efficiency ------------------------------------------------------------------

def mart_route_efficiency(wh: Warehouse, months: Sequence[dt.date] | None = None) -> DataFrame:
    """Per mode, destination and month: shipments, delays and on-time rate against the mode's rate."""
    s = _month(wh.fct_shipments.where(F.col("shipping_mode_key").isNotNull()))
    s = in_months(s, months)
    route = s.groupBy("shipping_mode_key", "geography_key", "report_month").agg(
        F.count(F.lit(1)).alias("total_shipments"),
        F.count_if(F.col("is_late_flag") == 0).alias("on_time_shipments"),
        F.count_if(F.col("is_late_flag") == 1).alias("late_shipments"),
        exact_avg(F.col("delivery_delay_days")).alias("_delay"),
        exact_avg(F.col("days_for_shipping_real")).alias("_actual"),
        exact_avg(F.col("days_for_shipment_scheduled")).alias("_scheduled"))
    mode = s.groupBy("shipping_mode_key", "report_month").agg(
        round_to(ratio(F.count_if(F.col("is_late_flag") == 0), F.count(F.lit(1))), 8, 4).alias("_mode_rate"))
    route = route.join(mode, ["shipping_mode_key", "report_month"]).withColumn(
        "_rate", ratio(F.col("on_time_shipments"), F.col("total_shipments")))
    modes = wh.dim_shipping_mode.select("shipping_mode_key", "shipping_mode_name")
    geo = wh.dim_geography.select("geography_key", "market", "order_region", "order_country", "order_state",
                                  "order_city")
    out = route.join(F.broadcast(modes), "shipping_mode_key").join(geo, "geography_key")
    return out.select(
        "shipping_mode_name", "market", "order_region", "order_country", "order_state", "order_city",
        "report_month", F.col("total_shipments").cast("long"), F.col("on_time_shipments").cast("long"),
        F.col("late_shipments").cast("long"), round_to(F.col("_rate"), 8, 4).alias("on_time_rate"),
        round_to(F.col("_delay"), 8, 2).alias("avg_delay_days"),
        round_to(F.col("_actual"), 8, 2).alias("avg_days_actual"),
        round_to(F.col("_scheduled"), 8, 2).alias("avg_days_scheduled"),
        round_to(ratio(F.col("_rate"), F.col("_mode_rate")), 5, 2).alias("efficiency_score"),
        "shipping_mode_key", "geography_key")


ROUTE_COLUMNS = ["shipping_mode_name", "market", "order_region", "order_country", "order_state", "order_city",
                 "report_month", "total_shipments", "on_time_shipments", "late_shipments", "on_time_rate",
                 "avg_delay_days", "avg_days_actual", "avg_days_scheduled", "efficiency_score"]


# --- customer value ------------------------------------------------------------------------

def _rfm_by_cuts(df: DataFrame) -> DataFrame:
    """Add r/f/m quintile scores within each month, ties broken by customer id, without sorting the customers.

    The rows at which quintiles end are found for all scores at once and broadcast: a dozen values a month.
    """
    values = {"recency_days": "_qr", "frequency_count": "f_score", "monetary_value": "m_score"}
    long = df.select("report_month", "customer_id", F.inline(F.array(*[
        F.struct(F.lit(out).alias("score"), F.col(c).cast("decimal(17,2)").alias("value")) for c, out in values.items()])))
    cuts = cut_rows(long, ["report_month", "score"], "value", "customer_id", ntile_ends(5)).groupBy("report_month").agg(
        *[F.max(F.when(F.col("score") == out, F.col("cuts"))).alias(f"_cuts{out}") for out in values.values()])
    df = df.join(F.broadcast(cuts), "report_month", "left")
    df = df.withColumns({out: bucket(F.col(c).cast("decimal(17,2)"), F.col("customer_id"), F.coalesce(f"_cuts{out}", F.array())) for c, out in values.items()})
    return _rfm_digits(df)


def _rfm_digits(df: DataFrame) -> DataFrame:
    df = df.withColumn("r_score", (F.lit(6) - F.col("_qr")).cast("int")).drop("_qr")
    return df.withColumn("rfm_score", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                                               F.col("m_score").cast("string")))


def _rfm(df: DataFrame, ties: Sequence[str]) -> DataFrame:
    """Add r/f/m quintile scores within each month; ties broken by ``ties`` ascending."""
    tie_cols = [F.col(t).asc_nulls_first() for t in ties]
    df = quintiles(df, ["report_month"], [F.col("recency_days").asc_nulls_first(), *tie_cols], "_qr")
    df = quintiles(df, ["report_month"], [F.col("frequency_count").asc_nulls_first(), *tie_cols], "f_score")
    df = quintiles(df, ["report_month"], [F.col("monetary_value").asc_nulls_first(), *tie_cols], "m_score")
    return _rfm_digits(df)


def _customer_month(orders: DataFrame, key: str) -> DataFrame:
    o = _month(orders).withColumn("_order_day", key_to_date(F.col("order_date_key")))
    agg = o.groupBy(key, "report_month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("sales_amount").alias("_revenue"), F.sum("order_profit").alias("_profit"),
        exact_avg(F.col("sales_amount")).alias("_aov"),
        F.sum("is_late_flag").alias("late_delivery_count"),
        F.max("_order_day").alias("_last_order_day"))
    return agg.withColumn("recency_days", F.datediff(F.last_day("report_month"), F.col("_last_order_day")))


def customer_months(wh: Warehouse, months: Sequence[dt.date] | None = None, earlier: DataFrame | None = None) -> DataFrame:
    """Each customer's activity per month with orders, and totals from the first order to month end.

    ``earlier`` holds the customers' totals before the first of ``months`` (``CUSTOMER_TOTALS``). Then only orders from
    that month on are read; without it, all earlier orders are.
    """
    orders = wh.fct_orders
    if months:
        first, last = min(months), max(months)
        orders = orders.where((F.col("order_year") <= last.year) & (F.col("order_date_key") <= _first_key(last) + 30))
        if earlier is not None:
            orders = orders.where((F.col("order_year") >= first.year) & (F.col("order_date_key") >= _first_key(first)))
    monthly = _customer_month(orders, "customer_id")
    if earlier is not None:
        monthly = monthly.unionByName(earlier.select(
            "customer_id", "report_month", F.col("frequency_count").alias("total_orders"), F.col("revenue").alias("_revenue")), allowMissingColumns=True)
    to_date = Window.partitionBy("customer_id").orderBy("report_month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumns({"frequency_count": F.sum("total_orders").over(to_date), "revenue": F.sum("_revenue").over(to_date)})


#: A customer's orders and revenue from the first order to the end of a month.
CUSTOMER_TOTALS = ["customer_id", "report_month", "frequency_count", "revenue"]


def customer_totals(monthly: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """Totals of all customers so far at the end of each of ``months``, from their ``customer_months``."""
    following = F.lead("report_month").over(Window.partitionBy("customer_id").orderBy("report_month"))
    ends = F.filter(F.array(*[F.lit(m) for m in months]), lambda m: (m >= F.col("report_month")) & (F.col("_next").isNull() | (m < F.col("_next"))))
    return monthly.withColumn("_next", following).select("customer_id", F.explode(ends).alias("report_month"), "frequency_count",
                                                         F.col("revenue").cast("decimal(38,2)").alias("revenue"))


def mart_customer_segment_value(wh: Warehouse, months: Sequence[dt.date] | None = None, monthly: DataFrame | None = None) -> DataFrame:
    """Per customer and month: activity, totals from the first order to month end, RFM quintiles.

    ``monthly`` may hand over the stored ``customer_months``, if they are already built.
    """
    monthly = customer_months(wh, months) if monthly is None else monthly
    monthly = _rfm_by_cuts(materialize(in_months(monthly.withColumn("monetary_value", round_to(F.col("revenue"), 15, 2)), months)))
    segment = _current(wh.dim_customer, "customer_id", "customer_key", ["customer_segment"])
    return monthly.join(segment, "customer_id", "left").select(
        "customer_id", "report_month", "customer_segment", F.col("total_orders").cast("long"),
        round_to(F.col("_revenue"), 15, 2).alias("total_revenue"),
        round_to(F.col("_profit"), 15, 2).alias("total_profit"),
        round_to(F.col("_aov"), 12, 2).alias("avg_order_value"),
        F.col("late_delivery_count").cast("long"),
        round_to(ratio(F.col("late_delivery_count"), F.col("total_orders")), 8, 4).alias("late_delivery_rate"),
        F.col("recency_days").cast("int"), F.col("frequency_count").cast("long"), "monetary_value",
        "r_score", "f_score", "m_score", "rfm_score")


def mart_customer_segment_value_literal(wh: Warehouse, months: Sequence[dt.date] | None = None) -> DataFrame:
    """Literal RFM mart, kept for parity with earlier reports: per customer version, lifetime over all months."""
    orders = wh.fct_orders
    monthly = _customer_month(orders, "customer_key")
    lifetime = orders.groupBy(F.col("customer_key").alias("_life_key")).agg(
        F.count_distinct("order_id").alias("frequency_count"),
        round_to(F.sum("sales_amount"), 15, 2).alias("monetary_value"),
        F.max("customer_id").alias("customer_id"))
    monthly = monthly.join(lifetime, F.col("customer_key").eqNullSafe(F.col("_life_key")), "left").drop("_life_key")
    monthly = _rfm(materialize(in_months(monthly, months)), ["customer_id", "customer_key"])
    return monthly.select(
        "customer_key", "report_month", "customer_id", F.col("total_orders").cast("long"),
        F.col("recency_days").cast("int"), F.col("frequency_count").cast("long"), "monetary_value", "rfm_score")


# --- inventory velocity ---------------------------------------------------------------------

def mart_inventory_velocity(wh: Warehouse, months: Sequence[dt.date] | None = None) -> DataFrame:
    """Per product and month: units, revenue, turnover against its category, velocity tier."""
    products = wh.dim_product.select("product_card_id", "category_id", "category_name", "department_id",
                                     "department_name")
    lines = _month(wh.fct_order_items).join(products, "product_card_id").where(F.col("category_id").isNotNull())
    lines = in_months(lines, months)
    p = lines.groupBy("product_card_id", "report_month").agg(
        F.max("category_id").alias("category_id"),
        F.sum("order_item_quantity").alias("units_sold"),
        F.sum("order_item_total").alias("_revenue"), F.sum("order_item_profit").alias("_profit"),
        exact_avg(F.col("order_item_product_price")).alias("_price"),
        exact_avg(F.col("order_item_discount_rate")).alias("_discount"))
    cat = p.groupBy("category_id", "report_month").agg(
        F.sum("units_sold").alias("_cat_units"), F.count(F.lit(1)).alias("_cat_products"))
    p = p.join(cat, ["category_id", "report_month"])
    units, cat_units = F.col("units_sold"), F.col("_cat_units")
    tier = (F.when(units >= exact("0.20") * cat_units, "fast").when(units >= exact("0.10") * cat_units, "medium")
            .when(units > 0, "slow").otherwise("dead"))
    names = products.drop("category_id")
    return p.join(names, "product_card_id").select(
        "product_card_id", "report_month", "category_id", "category_name", "department_id", "department_name",
        F.col("units_sold").cast("long"),
        round_to(F.col("_revenue"), 15, 2).alias("total_revenue"),
        round_to(F.col("_profit"), 15, 2).alias("total_profit"),
        round_to(F.col("_price"), 10, 2).alias("avg_unit_price"),
        round_to(F.col("_discount"), 8, 4).alias("avg_discount_rate"),
        round_to(ratio(units * F.col("_cat_products"), cat_units), 8, 4).alias("inventory_turnover_rate"),
        tier.alias("velocity_tier"))


# --- late-delivery risk ------------------------------------------------------------------------

def empty_predictions() -> list[Column]:
    """The four prediction columns, empty until the model scores the mart."""
    return [
        F.lit(None).cast("decimal(5,4)").alias("predicted_risk_score"),
        F.lit(None).cast("int").alias("predicted_is_late"),
        F.lit(None).cast("string").alias("model_version"),
        F.lit(None).cast("timestamp").alias("prediction_ts"),
    ]

RISK_MART_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("report_month", T.DateType()),
    T.StructField("customer_id", T.LongType()), T.StructField("order_date_key", T.IntegerType()),
    T.StructField("days_for_shipment_scheduled", T.IntegerType()), T.StructField("shipping_mode", T.StringType()),
    T.StructField("order_region", T.StringType()), T.StructField("customer_segment", T.StringType()),
    T.StructField("product_category", T.StringType()), T.StructField("order_item_quantity", T.LongType()),
    T.StructField("actual_is_late", T.IntegerType()), T.StructField("actual_delivery_delay_days", T.IntegerType()),
    T.StructField("predicted_risk_score", T.DecimalType(5, 4)), T.StructField("predicted_is_late", T.IntegerType()),
    T.StructField("model_version", T.StringType()), T.StructField("prediction_ts", T.TimestampType()),
])


def _order_lines_summary(wh: Warehouse, orders: DataFrame | None = None) -> DataFrame:
    """Category and quantity per order, of the given ``orders`` only if there are any."""
    cats = wh.dim_product.select("product_card_id", "category_name")
    lines = wh.fct_order_items.select("order_id", "product_card_id", "order_item_quantity")
    if orders is not None:
        lines = lines.join(orders.select("order_id"), "order_id", "left_semi")
    return lines.join(
        cats, "product_card_id", "left").groupBy("order_id").agg(
        F.min("category_name").alias("product_category"),
        F.sum("order_item_quantity").cast("long").alias("order_item_quantity"))


def mart_late_delivery_risk(wh: Warehouse, months: Sequence[dt.date] | None = None) -> DataFrame:
    """Per order: model features and actual outcome, with empty prediction columns."""
    o = in_months(_month(wh.fct_orders), months)
    modes = wh.dim_shipping_mode.select("shipping_mode_key", F.col("shipping_mode_name").alias("shipping_mode"))
    seg = wh.dim_customer.groupBy("customer_key").agg(F.max("customer_segment").alias("customer_segment"))
    out = (o.join(F.broadcast(modes), "shipping_mode_key", "left").join(seg, "customer_key", "left")
           .join(_order_lines_summary(wh, None if months is None else o), "order_id", "left"))
    return out.select(
        "order_id", "report_month", "customer_id", "order_date_key", "days_for_shipment_scheduled",
        "shipping_mode", "order_region", "customer_segment", "product_category", "order_item_quantity",
        F.col("is_late_flag").alias("actual_is_late"),
        F.col("delivery_delay_days").alias("actual_delivery_delay_days"), *empty_predictions())


def mart_late_delivery_risk_literal(wh: Warehouse, months: Sequence[dt.date] | None = None) -> DataFrame:
    """Literal risk-mart features, kept for parity with earlier reports (mode column = delivery status)."""
    o = in_months(_month(wh.fct_orders), months)
    return o.join(_order_lines_summary(wh), "order_id", "left").select(
        "order_id", F.col("delivery_status").alias("shipping_mode"), "product_category", "order_item_quantity")


def build_mart(wh: Warehouse, name: str, months: Sequence[dt.date] | None = None) -> DataFrame:
    builders = {
        "mart_supplier_performance": mart_supplier_performance,
        "mart_route_efficiency": lambda w, m: mart_route_efficiency(w, m).select(*ROUTE_COLUMNS),
        "mart_customer_segment_value": mart_customer_segment_value,
        "mart_inventory_velocity": mart_inventory_velocity,
        "mart_late_delivery_risk": mart_late_delivery_risk,
    }
    return builders[name](wh, months)


def backfill_counts(wh: Warehouse, start: dt.date, end: dt.date) -> DataFrame:
    """Rows per mart and month of a range, 0 included, from one pass per mart."""
    months = months_in_range(start, end)
    counts = None
    for name in MART_NAMES:
        c = build_mart(wh, name, months).groupBy("report_month").agg(F.count(F.lit(1)).alias("rows")).withColumn(
            "mart_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    spark = wh.spark
    grid = spark.createDataFrame([(n, m) for n in MART_NAMES for m in months],
                                 "mart_name string, report_month date")
    return grid.join(counts, ["mart_name", "report_month"], "left").select(
        "mart_name", "report_month", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))


