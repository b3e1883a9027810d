"""Staging: type confirmed raw lines and split each batch into five staged tables.

Every staged table is keyed by ``(load_batch_id, natural key)``: a returning
customer or a re-sent line gets one row per batch. Orders keep their first line
(smallest ``ingestion_ts``, NULL latest, then smallest landing id) so order-level
fields come from one consistent line; lines, customers and products keep their
latest copy. Suppliers are the departments, scored per batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.hashing import row_hash
from orderlake.functions.numeric import exact, ratio, round_to
from orderlake.functions.parse import to_business_time, to_decimal, to_int, to_long
from orderlake.operators.dedup import earliest_first, keep_one, latest_first
from orderlake.schemas import (DECIMAL_FIELDS, FEED_FIELDS, INT_FIELDS, LONG_FIELDS, RAW_FIELDS,
                               STAGED_TABLES, TIMESTAMP_FIELDS, TYPED_FIELDS)


def typed_value(name: str, text: Column | None = None) -> Column:
    """The typing rule of one feed field applied to its text."""
    c = F.col(name) if text is None else text
    if name in LONG_FIELDS:
        return to_long(c)
    if name in INT_FIELDS:
        return to_int(c)
    if name in DECIMAL_FIELDS:
        p, s = DECIMAL_FIELDS[name]
        return to_decimal(c, p, s)
    if name in TIMESTAMP_FIELDS:
        return to_business_time(c)
    return c


def typed_lines(lines: DataFrame) -> DataFrame:
    """Raw lines with every typed feed field converted; text fields unchanged."""
    return lines.select(*[typed_value(f).alias(f) if f in TYPED_FIELDS else F.col(f) for f in RAW_FIELDS])


# --- the five staged tables -------------------------------------------------------------

def chosen_lines(name: str, lines: DataFrame) -> DataFrame:
    """The typed lines that a table in ``CHOSEN_BY`` is taken from, one per batch and key.

    Lines are chosen by their key before the other fields are typed, so that only those kept are typed.
    """
    key, order = CHOSEN_BY[name]
    return typed_lines(keep_one(lines.withColumn("_key", typed_value(key)), ["load_batch_id", "_key"], order("ingestion_ts", "id")))


def stage_orders(typed: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """One order per batch and order id, from its first line, with delay, late flag and margin."""
    first = keep_one(typed, ["load_batch_id", "order_id"], earliest_first("ingestion_ts", "id")) if first is None else first
    delay = F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled")
    margin = F.try_divide(F.col("order_profit_per_order"), F.nullif(F.col("sales"), F.lit(0)))
    return first.select(
        "load_batch_id", "order_id", "order_customer_id", "order_date", "order_status",
        F.col("type").alias("order_type"), "order_region", "order_city", "order_state",
        "order_country", "order_zipcode", "shipping_date", "shipping_mode",
        "days_for_shipping_real", "days_for_shipment_scheduled",
        delay.alias("delivery_delay_days"),
        (delay > 0).cast("int").alias("is_late_flag"),
        "late_delivery_risk", "delivery_status",
        F.col("sales").alias("sales_amount"), "benefit_per_order", "sales_per_customer",
        F.col("order_profit_per_order").alias("order_profit"),
        round_to(F.bround(margin, 6), 8, 4).alias("profit_margin_pct"),
        "market", "latitude", "longitude",
    )


def latest_items(typed: DataFrame) -> DataFrame:
    """The latest typed copy of each line per batch (all feed fields kept)."""
    return keep_one(typed, ["load_batch_id", "order_item_id"], latest_first("ingestion_ts", "id"))


def stage_order_items(typed: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """One staged line per batch and line id, with line profit."""
    items = latest_items(typed) if items is None else items
    return items.select(
        "load_batch_id", "order_item_id", "order_id", "product_card_id",
        F.col("department_id"), "order_item_quantity", "order_item_product_price",
        "order_item_discount", "order_item_discount_rate", "order_item_total",
        "order_item_profit_ratio",
        round_to(F.col("order_item_total") * F.col("order_item_profit_ratio"), 12, 2).alias("order_item_profit"),
    )


CUSTOMER_TRACKED = ["customer_segment", "customer_city", "customer_state", "customer_country",
                    "customer_zipcode", "customer_street"]


def stage_customers(typed: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Each customer's latest attributes per batch, fingerprinted on six tracked fields."""
    latest = keep_one(typed, ["load_batch_id", "customer_id"], latest_first("ingestion_ts", "id")) if latest is None else latest
    return latest.select(
        "load_batch_id", "customer_id", "customer_fname", "customer_lname", "customer_email",
        *CUSTOMER_TRACKED,
        row_hash(*[F.col(c) for c in CUSTOMER_TRACKED]).alias("row_hash"),
    )


def stage_products(typed: DataFrame, latest: DataFrame | None = None) -> DataFrame:
    """Each product's latest catalogue attributes per batch."""
    latest = keep_one(typed, ["load_batch_id", "product_card_id"], latest_first("ingestion_ts", "id")) if latest is None else latest
    return latest.select(
        "load_batch_id", "product_card_id", "product_name", "product_price", "product_status",
        "category_id", "category_name", "department_id", "department_name", "product_image",
    )


#: Staged columns that hold a feed field under another name.
RENAMED = {"order_type": "type", "sales_amount": "sales", "order_profit": "order_profit_per_order"}

#: The key of each staged table that is taken line by line from the feed, and which of its lines counts.
CHOSEN_BY = {"stg_orders": ("order_id", earliest_first), "stg_order_items": ("order_item_id", latest_first),
             "stg_customers": ("customer_id", latest_first), "stg_products": ("product_card_id", latest_first)}


def feed_field(column: str | None) -> str | None:
    """The feed field that a staged column shows, None if the column is computed."""
    field = RENAMED.get(column, column)
    return field if field in FEED_FIELDS else None


def with_origin(name: str, staged: DataFrame, lines: DataFrame) -> DataFrame:
    """A staged table's rows with the landed line each was taken from: ``_raw_id``, ``_source_file``, and its text fields in ``_raw``.

    ``name`` is one of the tables in ``CHOSEN_BY``; ``lines`` are the confirmed raw lines.
    """
    key, order = CHOSEN_BY[name]
    origin = lines.select(F.col("load_batch_id").alias("_batch"), typed_value(key).alias("_key"), F.col("id").alias("_raw_id"), "ingestion_ts",
                          F.col("source_file").alias("_source_file"), F.struct(*FEED_FIELDS).alias("_raw"))
    chosen = keep_one(origin, ["_batch", "_key"], order("ingestion_ts", "_raw_id")).drop("ingestion_ts")
    return staged.join(chosen, (F.col("load_batch_id") == F.col("_batch")) & F.col(key).eqNullSafe(F.col("_key"))).drop("_batch", "_key")


def performance_tier(score4: Column) -> Column:
    """Tier of a score rounded to 4 places: cut-offs 0.50, 0.65 and 0.80, open-ended."""
    return (F.when(score4 >= 0.80, "platinum").when(score4 >= 0.65, "gold")
            .when(score4 >= 0.50, "silver").when(score4.isNotNull(), "bronze"))


def stage_suppliers(typed: DataFrame, items: DataFrame | None = None) -> DataFrame:
    """Score each department per batch on on-time delivery, margin and volume.

    Counts distinct late orders against distinct orders, averages each line's
    profit / sales as the margin, and normalises volume by the batch's busiest
    supplier. The largest department name and market (binary order) label it.
    """
    items = latest_items(typed) if items is None else items
    lines = items.where(F.col("department_id").isNotNull())
    line_margin = F.when(F.col("sales") != 0, F.try_divide("order_profit_per_order", "sales"))
    per_supplier = lines.groupBy("load_batch_id", F.col("department_id").alias("supplier_id")).agg(
        F.max("department_name").alias("supplier_name"),
        F.max("market").alias("supplier_market"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct(F.when(F.col("late_delivery_risk") == 1, F.col("order_id"))).alias("late"),
        F.avg(line_margin).alias("margin_raw"),
    )
    batch_max = per_supplier.groupBy("load_batch_id").agg(F.max("total_orders").alias("max_orders"))
    scored = per_supplier.join(batch_max, "load_batch_id").withColumns({
        "rate_raw": F.lit(1) - ratio(F.col("late"), F.greatest(F.col("total_orders"), F.lit(1))),
        "margin0": F.coalesce(F.col("margin_raw"), F.lit(0)),
        "volume": F.coalesce(ratio(F.col("total_orders"), F.col("max_orders")), F.lit(0)),
    })
    score_raw = exact("0.5") * F.col("rate_raw") + exact("0.3") * F.col("margin0") + exact("0.2") * F.col("volume")
    out = scored.withColumns({
        "on_time_rate": round_to(F.col("rate_raw"), 8, 4),
        "avg_profit_margin": round_to(F.col("margin0"), 8, 4),
        "composite_score": round_to(round_to(score_raw, 8, 4), 5, 2),
        "performance_tier": performance_tier(round_to(score_raw, 8, 4)),
    })
    # Stored decimals print with exactly their scale: 2 places for the score, 4 for the rate.
    out = out.withColumn("row_hash", row_hash(
        F.col("performance_tier"), F.col("composite_score").cast("string"), F.col("on_time_rate").cast("string")))
    return out.select(
        "load_batch_id", "supplier_id", "supplier_name", "supplier_market",
        F.col("total_orders").cast("long").alias("total_orders"), "on_time_rate",
        "avg_profit_margin", "composite_score", "performance_tier", "row_hash")


def _four_places(c: Column) -> Column:
    return F.format_string("%.4f", c)


def stage_suppliers_literal(typed: DataFrame) -> DataFrame:
    """Literal supplier staging, kept for parity with earlier supplier reports.

    Groups all typed lines (no de-duplication) by department, name and market,
    divides summed late lines by distinct orders, uses mean order profit in
    currency as the margin, rounds the score to 4 places half to even, bins it
    into right-closed tiers, keeps each department's largest (name, market)
    group, and fingerprints formatted values with case kept.
    """
    groups = typed.where(F.col("department_id").isNotNull() & F.col("department_name").isNotNull()
                         & F.col("market").isNotNull())
    agg = groups.groupBy("load_batch_id", "department_id", "department_name", "market").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.coalesce(F.sum("late_delivery_risk"), F.lit(0)).alias("late_lines"),
        F.avg("order_profit_per_order").alias("profit_mean"),
    )
    batch_max = agg.groupBy("load_batch_id").agg(F.max("total_orders").alias("max_orders"))
    scored = agg.join(batch_max, "load_batch_id").withColumns({
        "rate_raw": (F.lit(1.0) - F.col("late_lines").cast("double")
                     / F.greatest(F.col("total_orders"), F.lit(1)).cast("double")),
        "margin0": F.coalesce(F.col("profit_mean").cast("double"), F.lit(0.0)),
        "volume": F.when(F.col("max_orders") > 0,
                         F.col("total_orders").cast("double") / F.col("max_orders")).otherwise(0.0),
    })
    score4 = F.bround(0.5 * F.col("rate_raw") + 0.3 * F.col("margin0") + 0.2 * F.col("volume"), 4)
    tier = (F.when((score4 > -0.001) & (score4 <= 0.499), "bronze")
            .when((score4 > 0.499) & (score4 <= 0.649), "silver")
            .when((score4 > 0.649) & (score4 <= 0.799), "gold")
            .when((score4 > 0.799) & (score4 <= 1.001), "platinum").otherwise("nan"))
    scored = scored.withColumns({"score4": score4, "performance_tier": tier})
    best = keep_one(scored, ["load_batch_id", "department_id"],
                    [F.col("department_name").desc(), F.col("market").desc()])
    literal_hash = F.md5(F.regexp_replace(F.concat_ws(
        "|", F.col("performance_tier"), _four_places(F.col("score4")), _four_places(F.col("rate_raw"))), r"^\s+|\s+$", ""))
    return best.select(
        "load_batch_id", F.col("department_id").alias("supplier_id"),
        F.col("department_name").alias("supplier_name"), F.col("market").alias("supplier_market"),
        F.col("total_orders").cast("long").alias("total_orders"),
        round_to(F.col("rate_raw"), 5, 4).alias("on_time_rate"),
        round_to(F.col("margin0"), 8, 4).alias("avg_profit_margin"),
        round_to(F.col("score4"), 5, 2).alias("composite_score"),
        "performance_tier", literal_hash.alias("row_hash"))


# --- diagnostics over the confirmed feed -------------------------------------------------

def feed_type_rejects(lines: DataFrame) -> DataFrame:
    """Per confirmed batch and typed field: values present and values typing turned into NULL."""
    aggs = []
    for f in TYPED_FIELDS:
        present = F.col(f).isNotNull()
        aggs.append(F.count_if(present).alias(f"{f}__present"))
        aggs.append(F.count_if(present & typed_value(f).isNull()).alias(f"{f}__rejected"))
    wide = lines.groupBy("load_batch_id").agg(*aggs)
    stacked = F.inline(F.array(*[
        F.struct(F.lit(f).alias("column_name"), F.col(f"{f}__present").cast("long").alias("values_present"),
                 F.col(f"{f}__rejected").cast("long").alias("values_rejected"))
        for f in TYPED_FIELDS]))
    return wide.select("load_batch_id", stacked)


def duplicate_feed_lines(lines: DataFrame) -> DataFrame:
    """Order lines landed more than once across confirmed batches, and whether copies disagree."""
    # The typed id groups the copies; the fingerprint below compares the original text.
    keyed = lines.withColumn("_item_key", to_long(F.col("order_item_id").cast("string"))).where(
        F.col("_item_key").isNotNull())
    # Copies differ when their fingerprints over the 53 feed fields differ. Each
    # field enters as (is NULL, text), so NULL differs from empty text and a NULL
    # cannot trade places with a value; min against max needs no distinct count.
    parts = []
    for f in FEED_FIELDS:
        parts += [F.col(f).isNull(), F.coalesce(F.col(f), F.lit(""))]
    fingerprint = F.xxhash64(*parts)
    order = F.struct(F.col("ingestion_ts").isNull(), F.col("ingestion_ts"), F.col("id"))
    agg = keyed.groupBy(F.col("_item_key").alias("order_item_id")).agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("load_batch_id").alias("batches"),
        F.min_by("load_batch_id", order).alias("first_batch_id"),
        F.max_by("load_batch_id", order).alias("last_batch_id"),
        (F.min(fingerprint) != F.max(fingerprint)).alias("differs"),
    )
    return agg.where(F.col("copies") >= 2).select(
        "order_item_id", F.col("copies").cast("long"), F.col("batches").cast("long"),
        "first_batch_id", "last_batch_id", "differs")


def late_arrival_months(orders: DataFrame, batches: DataFrame) -> DataFrame:
    """Report months each batch touches; ``first_seen`` when no earlier batch had that month."""
    months = orders.where(F.col("order_date").isNotNull()).groupBy(
        "load_batch_id", F.trunc(F.to_date("order_date"), "month").alias("report_month")).agg(
        F.count(F.lit(1)).alias("orders"))
    seq = batches.select(F.col("batch_id").alias("load_batch_id"), "batch_seq")
    with_seq = months.join(seq, "load_batch_id")
    first = with_seq.groupBy("report_month").agg(F.min("batch_seq").alias("first_seq"))
    return with_seq.join(first, "report_month").select(
        "load_batch_id", "report_month", F.col("orders").cast("long"),
        (F.col("batch_seq") == F.col("first_seq")).alias("first_seen"))


def staged_counts(staged: dict[str, DataFrame], batch_ids: DataFrame) -> DataFrame:
    """Rows per batch and staged table, 0 included."""
    counts = None
    for name in STAGED_TABLES:
        c = staged[name].groupBy("load_batch_id").agg(F.count(F.lit(1)).alias("rows")).withColumn(
            "table_name", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    grid = batch_ids.select("load_batch_id", F.explode(F.array(*[F.lit(n) for n in STAGED_TABLES])).alias(
        "table_name"))
    return grid.join(counts, ["load_batch_id", "table_name"], "left").select(
        "load_batch_id", "table_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
