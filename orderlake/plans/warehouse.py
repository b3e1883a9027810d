"""Star schema: calendar, mode, geography, product, customer and supplier dimensions, three facts.

A ``Warehouse`` is the state after applying a set of batches in ledger order.
Facts are insert-if-absent: each order, line and shipment comes from the
first batch that holds a loadable row for it, and its dimension keys are those
current after that batch's merge. Everything is derived set-wise from the
staged batches, so re-running with the same batches yields the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.functions.dates import date_key
from orderlake.functions.numeric import round_to
from orderlake.functions.text import folded
from orderlake.operators import scd2
from orderlake.operators.dedup import keep_one
from orderlake.operators.ranking import new_keys
from orderlake.plans.layers import FeedLayers
from orderlake.session import materialize, path_exists

CUSTOMER_ATTRS = ["customer_fname", "customer_lname", "customer_email", "customer_segment",
                  "customer_city", "customer_state", "customer_country", "customer_zipcode",
                  "customer_street"]
SUPPLIER_ATTRS = ["supplier_name", "supplier_market", "on_time_rate", "avg_profit_margin",
                  "composite_score", "performance_tier"]
DIM_CUSTOMER_COLUMNS = ["customer_key", "customer_id", *CUSTOMER_ATTRS, "effective_from", "effective_to",
                        "is_current", "row_hash"]
DIM_SUPPLIER_COLUMNS = ["supplier_key", "supplier_id", *SUPPLIER_ATTRS, "effective_from", "effective_to",
                        "is_current", "row_hash"]

SUPPLIER_VERSION_SCHEMA = T.StructType([
    T.StructField("supplier_key", T.LongType()), T.StructField("supplier_id", T.LongType()),
    T.StructField("supplier_name", T.StringType()), T.StructField("supplier_market", T.StringType()),
    T.StructField("on_time_rate", T.DecimalType(8, 4)), T.StructField("avg_profit_margin", T.DecimalType(8, 4)),
    T.StructField("composite_score", T.DecimalType(5, 2)), T.StructField("performance_tier", T.StringType()),
    T.StructField("effective_from", T.DateType()), T.StructField("effective_to", T.DateType()),
    T.StructField("is_current", T.IntegerType()), T.StructField("row_hash", T.StringType()),
])

# Default reporting calendar range, widened to cover the data.
CALENDAR_START = dt.date(2010, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

MERGE_OUTCOMES = ["inserted_new", "closed_old", "amended", "rejected", "unchanged"]

FACT_TABLES = ["fct_orders", "fct_order_items", "fct_shipments"]
WAREHOUSE_TABLES = ["dim_date", "dim_shipping_mode", "dim_geography", "dim_product", "dim_customer",
                    "dim_supplier", *FACT_TABLES]


def _keep(df: DataFrame) -> DataFrame:
    return materialize(df)


# --- calendar and seeds ---------------------------------------------------------------

def build_dim_date(orders: DataFrame | None, start: dt.date = CALENDAR_START,
                   end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, widened to every order and ship date."""
    if start > end:
        raise ValueError(f"calendar range is reversed: {start} > {end}")
    spark_orders = orders
    lo, hi = F.lit(start), F.lit(end)
    if spark_orders is not None:
        days = spark_orders.select(F.to_date("order_date").alias("d")).unionByName(
            spark_orders.select(F.to_date("shipping_date").alias("d")))
        bounds = days.agg(F.least(F.min("d"), lo).alias("lo"), F.greatest(F.max("d"), hi).alias("hi"))
        bounds = bounds.select(F.coalesce("lo", lo).alias("lo"), F.coalesce("hi", hi).alias("hi"))
    else:
        from pyspark.sql import SparkSession

        bounds = SparkSession.getActiveSession().range(1).select(lo.alias("lo"), hi.alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_key"), d,
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter_num"),
        F.year(d).alias("year_num"),
        F.quarter(d).alias("fiscal_quarter"),
        F.year(d).alias("fiscal_year"),
        F.dayofweek(d).isin(1, 7).cast("int").alias("is_weekend"),
        F.lit(0).alias("is_holiday"),
    )


def seed_dim_shipping_mode(modes: DataFrame) -> DataFrame:
    """The mode list with a stable key per mode name (its position in name order)."""
    keyed = new_keys(modes.select("shipping_mode_name", "avg_days_committed", "service_tier").dropDuplicates(
        ["shipping_mode_name"]), [F.col("shipping_mode_name")], 0, "shipping_mode_key")
    return keyed.select(F.col("shipping_mode_key").cast("int"), "shipping_mode_name", "avg_days_committed",
                        "service_tier")


def extend_dim_shipping_mode(previous: DataFrame, modes: DataFrame) -> DataFrame:
    """Previous modes with their keys and values, plus new ones keyed after the largest existing key."""
    fresh = seed_dim_shipping_mode(modes.join(previous.select("shipping_mode_name"), "shipping_mode_name", "left_anti"))
    start = previous.agg(F.coalesce(F.max("shipping_mode_key"), F.lit(0))).scalar()
    return previous.unionByName(fresh.withColumn("shipping_mode_key", (F.col("shipping_mode_key") + start).cast("int")))


def mode_key_lookup(orders: DataFrame, modes: DataFrame) -> DataFrame:
    """Attach ``shipping_mode_key`` by mode name, ignoring case, accents and trailing spaces.

    The mode dimension is a seed list of a few rows, so it is broadcast.
    """
    m = modes.select(folded("shipping_mode_name").alias("_mode"), "shipping_mode_key")
    return orders.join(F.broadcast(m), folded("shipping_mode") == F.col("_mode"), "left").drop("_mode")


GEO_PARTS = ["order_country", "order_state", "order_city"]


def _geo_fold(prefix: str = "") -> list[Column]:
    return [folded(F.col(p)).alias(f"{prefix}{p}") for p in GEO_PARTS]


def _geography_groups(orders_with_seq: DataFrame) -> DataFrame:
    """One row per folded place, named and ordered by its spelling in the first batch that has it.

    Later batches with other spellings therefore never rename a place or move its key.
    """
    src = orders_with_seq.where(F.col("order_country").isNotNull() & F.col("order_city").isNotNull())
    return src.groupBy(*_geo_fold("_k_")).agg(
        F.min(F.struct("batch_seq", *GEO_PARTS)).alias("_first"),
        F.min(F.struct("market", "order_region")).alias("_mr"),
        F.avg("latitude").alias("_lat"), F.avg("longitude").alias("_lon"),
    )


def _geography_rows(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        "geography_key", F.col("_mr.market").alias("market"), F.col("_mr.order_region").alias("order_region"),
        *[F.col(f"_first.{p}").alias(p) for p in GEO_PARTS], round_to(F.col("_lat"), 10, 6).alias("latitude"),
        round_to(F.col("_lon"), 10, 6).alias("longitude"))


def load_dim_geography(orders_with_seq: DataFrame) -> DataFrame:
    """One row per folded (country, state, city) with mean coordinates and a stable key."""
    return _geography_rows(new_keys(_geography_groups(orders_with_seq), [F.col("_first")], 0, "geography_key"))


def geography_match(orders: DataFrame, geo: DataFrame) -> DataFrame:
    """Orders with the ``geography_key`` of their folded destination; NULL state never matches."""
    g = geo.select("geography_key", *[folded(F.col(p)).alias(f"_g_{p}") for p in GEO_PARTS])
    cond = None
    for p in GEO_PARTS:
        c = folded(F.col(p)) == F.col(f"_g_{p}")
        cond = c if cond is None else cond & c
    return orders.join(g, cond, "left").drop(*[f"_g_{p}" for p in GEO_PARTS])


def load_dim_product(products_with_seq: DataFrame) -> DataFrame:
    """Type 1 product dimension: first batch sets all columns, later ones overwrite five."""
    src = products_with_seq.where(F.col("product_card_id").isNotNull())
    agg = src.groupBy("product_card_id").agg(
        F.min("batch_seq").alias("_first_seq"),
        F.min_by(F.struct("category_id", "department_id", "product_image"), "batch_seq").alias("_first"),
        F.max_by(F.struct("product_name", "product_price", "product_status", "category_name",
                          "department_name"), "batch_seq").alias("_last"),
        F.min("first_success_ts").alias("created_at"),
        F.max("first_success_ts").alias("updated_at"),
    )
    keyed = new_keys(agg, [F.col("_first_seq"), F.col("product_card_id")], 0, "product_key")
    return keyed.select(
        "product_key", "product_card_id", "_last.product_name", "_last.product_price", "_last.product_status",
        "_first.category_id", "_last.category_name", "_first.department_id", "_last.department_name",
        "_first.product_image", "created_at", "updated_at")


def extend_dim_geography(previous: DataFrame, orders_with_seq: DataFrame) -> DataFrame:
    """Previous geography rows unchanged, plus new places keyed after the largest existing key."""
    groups = _geography_groups(orders_with_seq)
    known = previous.select(*[folded(F.col(p)).alias(f"_p_{p}") for p in GEO_PARTS])
    cond = None
    for p in GEO_PARTS:
        c = F.col(f"_k_{p}").eqNullSafe(F.col(f"_p_{p}"))
        cond = c if cond is None else cond & c
    fresh = groups.join(known, cond, "left_anti")
    start = previous.agg(F.coalesce(F.max("geography_key"), F.lit(0)).cast("long")).scalar()
    keyed = _geography_rows(new_keys(fresh, [F.col("_first")], start, "geography_key"))
    return previous.unionByName(keyed.select(*previous.columns))


def extend_dim_product(previous: DataFrame, products_with_seq: DataFrame) -> DataFrame:
    """Type 1 update of a previous product dimension with later batches; new products get new keys."""
    latest = load_dim_product(products_with_seq).drop("product_key")
    upd = latest.select("product_card_id", *[F.col(c).alias(f"_n_{c}") for c in TYPE1_COLUMNS],
                        F.col("updated_at").alias("_n_updated_at"))
    merged = previous.join(upd, "product_card_id", "left")
    hit = F.col("_n_updated_at").isNotNull()
    kept = merged.select(
        *[F.when(hit, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) if c in TYPE1_COLUMNS else F.col(c)
          for c in previous.columns if c != "updated_at"],
        F.when(hit, F.col("_n_updated_at")).otherwise(F.col("updated_at")).alias("updated_at"))
    fresh = latest.join(previous.select("product_card_id"), "product_card_id", "left_anti")
    first = products_with_seq.groupBy("product_card_id").agg(F.min("batch_seq").alias("_first_seq"))
    start = previous.agg(F.coalesce(F.max("product_key"), F.lit(0)).cast("long")).scalar()
    keyed = new_keys(fresh.join(first, "product_card_id"), [F.col("_first_seq"), F.col("product_card_id")], start,
                     "product_key")
    return kept.select(*previous.columns).unionByName(keyed.select(*previous.columns))


# Product attributes overwritten in place by later batches (type 1).
TYPE1_COLUMNS = ["product_name", "product_price", "product_status", "category_name", "department_name"]

DIM_PRODUCT_COLUMNS = ["product_key", "product_card_id", "product_name", "product_price", "product_status",
                       "category_id", "category_name", "department_id", "department_name", "product_image"]


class Warehouse:
    """Warehouse tables after applying ``batches`` (default: every confirmed batch) in ledger order.

    ``effective_date`` overrides every batch's effective date for the two
    versioned dimensions (the backfill job dates changes at its range end).
    """

    def __init__(self, layers: FeedLayers, batch_ids: DataFrame | None = None,
                 effective_date: dt.date | None = None, customer_versions: DataFrame | None = None,
                 previous: "Warehouse | StoredWarehouse | None" = None):
        self.layers = layers
        self.spark = layers.spark
        self._batch_ids = batch_ids
        self.effective_date = effective_date
        self._initial_customers = customer_versions
        # State after earlier batches: only this warehouse's batches are applied on top of it.
        self.previous = previous

    # -- inputs -----------------------------------------------------------------------
    @cached_property
    def batches(self) -> DataFrame:
        b = self.layers.batches
        if self._batch_ids is not None:
            b = b.join(self._batch_ids.select(F.col("load_batch_id").alias("batch_id")).distinct(),
                       "batch_id", "left_semi")
        if self.effective_date is not None:
            b = b.withColumn("effective_date", F.lit(self.effective_date))
        return b

    def _with_seq(self, staged: DataFrame) -> DataFrame:
        seq = self.batches.select(F.col("batch_id").alias("load_batch_id"), "batch_seq", "effective_date",
                                  "first_success_ts")
        return staged.join(seq, "load_batch_id")

    @cached_property
    def orders(self) -> DataFrame:
        return self._with_seq(self.layers.stg_orders)

    @cached_property
    def items(self) -> DataFrame:
        return self._with_seq(self.layers.stg_order_items)

    @cached_property
    def initial_customers(self) -> DataFrame:
        if self._initial_customers is not None:
            return self._initial_customers
        if self.previous is not None:
            return self.previous.dim_customer
        return self.layers.table("customer_versions")

    # -- dimensions ------------------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        days = build_dim_date(self.orders)
        if self.previous is None:
            return days
        # Existing days are kept; only missing ones are added.
        return self.previous.dim_date.unionByName(days.join(self.previous.dim_date.select("date_key"), "date_key",
                                                            "left_anti"))

    @cached_property
    def dim_shipping_mode(self) -> DataFrame:
        modes = self.layers.table("shipping_modes")
        if self.previous is None:
            return seed_dim_shipping_mode(modes)
        return _keep(extend_dim_shipping_mode(self.previous.dim_shipping_mode, modes))

    @cached_property
    def dim_geography(self) -> DataFrame:
        if self.previous is None:
            return _keep(load_dim_geography(self.orders))
        return _keep(extend_dim_geography(self.previous.dim_geography, self.orders))

    @cached_property
    def dim_product_full(self) -> DataFrame:
        products = self._with_seq(self.layers.stg_products)
        if self.previous is None:
            return _keep(load_dim_product(products))
        return _keep(extend_dim_product(self.previous.dim_product_full, products))

    @cached_property
    def dim_product(self) -> DataFrame:
        return self.dim_product_full.select(*DIM_PRODUCT_COLUMNS)

    @cached_property
    def customer_versions(self) -> DataFrame:
        """Customer versions with replay bookkeeping (``first_seq``, ``was_current``)."""
        return _keep(scd2.replay(self.initial_customers.select(*DIM_CUSTOMER_COLUMNS), self._incoming_customers,
                                 "customer_id", "customer_key", CUSTOMER_ATTRS))

    @property
    def _incoming_customers(self) -> DataFrame:
        return self._with_seq(self.layers.stg_customers).where(F.col("customer_id").isNotNull()).select(
            "customer_id", F.col("batch_seq").alias("seq"), F.col("effective_date").alias("eff_date"),
            *CUSTOMER_ATTRS, "row_hash")

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self.customer_versions.select(*DIM_CUSTOMER_COLUMNS)

    @cached_property
    def supplier_versions(self) -> DataFrame:
        return _keep(scd2.replay(self._initial_suppliers, self._incoming_suppliers, "supplier_id", "supplier_key", SUPPLIER_ATTRS))

    @property
    def _initial_suppliers(self) -> DataFrame:
        if self.previous is None:
            return self.spark.createDataFrame([], SUPPLIER_VERSION_SCHEMA)
        return self.previous.dim_supplier.select(*DIM_SUPPLIER_COLUMNS)

    @property
    def _incoming_suppliers(self) -> DataFrame:
        return self._with_seq(self.layers.stg_suppliers).select(
            "supplier_id", F.col("batch_seq").alias("seq"), F.col("effective_date").alias("eff_date"),
            *SUPPLIER_ATTRS, "row_hash")

    def dimension_merge_counts(self) -> DataFrame:
        """Per batch and versioned dimension: members new, changed, rejected and unchanged."""
        parts = []
        for name, initial, incoming in (("customer", self.initial_customers, self._incoming_customers),
                                        ("supplier", self._initial_suppliers, self._incoming_suppliers)):
            found = scd2.merge_outcomes(initial, incoming, f"{name}_id", f"{name}_key")
            counts = found.groupBy("seq").agg(*[F.count_if(F.col("outcome") == o).alias(o) for o in MERGE_OUTCOMES])
            parts.append(self.batches.select("batch_id", F.col("batch_seq").alias("seq")).join(counts, "seq", "left").select(
                F.col("batch_id").alias("load_batch_id"), F.lit(name).alias("dimension"),
                *[F.coalesce(o, F.lit(0)).cast("long").alias(o) for o in MERGE_OUTCOMES]))
        return parts[0].unionByName(parts[1])

    @cached_property
    def dim_supplier(self) -> DataFrame:
        return self.supplier_versions.select(*DIM_SUPPLIER_COLUMNS)

    # -- facts -----------------------------------------------------------------------
    @cached_property
    def order_checks(self) -> DataFrame:
        """Staged orders with the fact-load conditions evaluated."""
        known = self.dim_customer.select(F.col("customer_id").alias("order_customer_id")).distinct().withColumn(
            "_has_customer", F.lit(True))
        o = self.orders.join(known, "order_customer_id", "left")
        o = geography_match(o, self.dim_geography)
        return _keep(o.withColumns({
            "has_date": F.col("order_date").isNotNull(),
            "has_customer": F.col("_has_customer").isNotNull(),
            "has_geography": F.col("geography_key").isNotNull(),
        }).drop("_has_customer"))

    def _new_only(self, first: DataFrame, fact: str, key: str) -> DataFrame:
        """Drop keys an earlier batch already loaded (insert if absent)."""
        if self.previous is None:
            return first
        loaded = getattr(self.previous, fact).select(F.col(key).alias("_loaded"))
        return first.join(loaded, first[key].eqNullSafe(loaded["_loaded"]), "left_anti")

    def _with_previous(self, fact: str, new: DataFrame) -> DataFrame:
        if self.previous is None:
            return new
        return getattr(self.previous, fact).select(*new.columns).unionByName(new)

    @cached_property
    def fct_orders(self) -> DataFrame:
        return self._with_previous("fct_orders", self.new_fct_orders)

    @cached_property
    def fct_order_items(self) -> DataFrame:
        return self._with_previous("fct_order_items", self.new_fct_order_items)

    @cached_property
    def fct_shipments(self) -> DataFrame:
        return self._with_previous("fct_shipments", self.new_fct_shipments)

    @cached_property
    def new_fct_orders(self) -> DataFrame:
        cand = self.order_checks.where("has_date AND has_customer AND has_geography")
        first = self._new_only(keep_one(cand, ["order_id"], [F.col("batch_seq")]), "fct_orders", "order_id")
        first = mode_key_lookup(first, self.dim_shipping_mode)
        keys = scd2.key_after(self.customer_versions,
                              first.select(F.col("order_customer_id").alias("customer_id"),
                                           F.col("batch_seq").alias("seq")), "customer_id", "customer_key")
        first = first.join(keys, (first["order_customer_id"] == keys["customer_id"]) & (
            first["batch_seq"] == keys["seq"]), "left").drop("customer_id", "seq")
        return _keep(first.select(
            "order_id", F.col("order_customer_id").alias("customer_id"), "customer_key", "geography_key",
            "shipping_mode_key", date_key(F.col("order_date")).alias("order_date_key"),
            date_key(F.col("shipping_date")).alias("shipping_date_key"), "order_status", "order_type",
            "order_region", "sales_amount", "benefit_per_order", "sales_per_customer", "order_profit",
            "profit_margin_pct", "days_for_shipping_real", "days_for_shipment_scheduled",
            "delivery_delay_days", "is_late_flag", "late_delivery_risk", "delivery_status", "load_batch_id",
            F.year("order_date").alias("order_year")))

    @cached_property
    def item_checks(self) -> DataFrame:
        """Staged lines with the fact-load conditions evaluated."""
        dated = self.layers.stg_orders.where(F.col("order_date").isNotNull()).select(
            "load_batch_id", "order_id", F.col("order_date").alias("_order_date"))
        i = self.items.join(dated, ["load_batch_id", "order_id"], "left")
        products = self.dim_product.select("product_card_id", "product_key")
        suppliers = self.dim_supplier.select(F.col("supplier_id").alias("department_id")).distinct().withColumn(
            "_has_supplier", F.lit(True))
        i = i.join(products, "product_card_id", "left").join(suppliers, "department_id", "left")
        return _keep(i.withColumns({
            "has_order": F.col("_order_date").isNotNull(),
            "has_product": F.col("product_key").isNotNull(),
            "has_supplier": F.col("_has_supplier").isNotNull(),
        }).drop("_has_supplier"))

    @cached_property
    def new_fct_order_items(self) -> DataFrame:
        cand = self.item_checks.where("has_order AND has_product AND has_supplier")
        first = self._new_only(keep_one(cand, ["order_item_id"], [F.col("batch_seq")]), "fct_order_items",
                               "order_item_id")
        keys = scd2.key_after(self.supplier_versions,
                              first.select(F.col("department_id").alias("supplier_id"),
                                           F.col("batch_seq").alias("seq")), "supplier_id", "supplier_key")
        first = first.join(keys, (first["department_id"] == keys["supplier_id"]) & (
            first["batch_seq"] == keys["seq"]), "left").drop("supplier_id", "seq")
        return _keep(first.select(
            "order_item_id", "order_id", "product_card_id", "product_key",
            F.col("department_id").alias("supplier_id"), "supplier_key",
            date_key(F.col("_order_date")).alias("order_date_key"), "order_item_quantity",
            "order_item_product_price", "order_item_discount", "order_item_discount_rate", "order_item_total",
            "order_item_profit_ratio", "order_item_profit", "load_batch_id",
            F.year("_order_date").alias("order_year")))

    @cached_property
    def new_fct_shipments(self) -> DataFrame:
        cand = self.order_checks.where("has_date AND has_geography")
        first = self._new_only(keep_one(cand, ["order_id"], [F.col("batch_seq")]), "fct_shipments", "order_id")
        first = mode_key_lookup(first, self.dim_shipping_mode)
        return _keep(first.select(
            "order_id", "shipping_mode_key", date_key(F.col("shipping_date")).alias("shipping_date_key"),
            date_key(F.col("order_date")).alias("order_date_key"), "geography_key", "shipping_mode",
            "delivery_status", "days_for_shipping_real", "days_for_shipment_scheduled", "delivery_delay_days",
            "is_late_flag", "late_delivery_risk", "load_batch_id", F.year("order_date").alias("order_year")))

    # -- accounting ------------------------------------------------------------------
    def fact_load_rejects(self) -> DataFrame:
        """Outcome of every staged row feeding each fact table, counted per batch."""
        def outcomes(checks: DataFrame, fact: DataFrame, key: str, table: str, rules: list[tuple[str, str]]):
            loaded = fact.select(key, F.col("load_batch_id").alias("_fact_batch"))
            seq = self.batches.select(F.col("batch_id").alias("_fact_batch"), F.col("batch_seq").alias("_fact_seq"))
            # Facts from earlier batches (a previous state) precede every batch applied here.
            loaded = loaded.join(seq, "_fact_batch", "left").withColumn(
                "_fact_seq", F.coalesce(F.col("_fact_seq"), F.lit(0)))
            c = checks.join(loaded, checks[key].eqNullSafe(loaded[key]), "left").drop(loaded[key])
            outcome = None
            for cond, name in rules:
                outcome = F.when(~F.col(cond), name) if outcome is None else outcome.when(~F.col(cond), name)
            outcome = outcome.when(F.col("_fact_seq") < F.col("batch_seq"), "already_loaded").otherwise("written")
            return c.groupBy("load_batch_id", outcome.alias("outcome")).agg(
                F.count(F.lit(1)).alias("rows")).withColumn("fact_table", F.lit(table))

        orders = outcomes(self.order_checks, self.fct_orders, "order_id", "fct_orders",
                          [("has_date", "no_order_date"), ("has_customer", "no_customer"),
                           ("has_geography", "no_geography")])
        items = outcomes(self.item_checks, self.fct_order_items, "order_item_id", "fct_order_items",
                         [("has_order", "no_order"), ("has_product", "no_product"), ("has_supplier", "no_supplier")])
        ships = outcomes(self.order_checks, self.fct_shipments, "order_id", "fct_shipments",
                         [("has_date", "no_order_date"), ("has_geography", "no_geography")])
        return orders.unionByName(items).unionByName(ships).select(
            "load_batch_id", "fact_table", "outcome", F.col("rows").cast("long"))

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def table_counts(self) -> DataFrame:
        """Rows per warehouse table."""
        counts = None
        for name in WAREHOUSE_TABLES:
            c = self.table(name).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
                F.lit(name).alias("table_name"), "rows")
            counts = c if counts is None else counts.unionByName(c)
        return counts


class StoredWarehouse:
    """The warehouse state that a job's completed runs left under ``path``.

    Every run writes its dimensions whole and its new facts into folders of its own
    (``<table>/run=<run id>``). A run counts once ``applied`` lists it: then the newest
    run's dimensions and all runs' facts are the state. What a failed run
    wrote is never read, so the next run starts from where the last good one ended.

    Facts of many small runs are merged now and then into one folder. ``merged`` lists it with the folders it replaces
    in a single write, after which readers use it instead.
    """

    #: So many fact folders of one level are merged into one of the next, so a row is copied once per level.
    MERGE_AFTER = 10

    def __init__(self, spark, path: str):
        self.spark, self.path = spark, path
        self._runs = [r["run"] for r in self.applied.select("run").distinct().orderBy("run").collect()]
        #: Fact folders to read, with how often their rows have been merged.
        self.folders = dict.fromkeys(self._runs, 0)
        if path_exists(spark, f"{path}/merged"):
            for merge in spark.read.parquet(f"{path}/merged").orderBy("folder").collect():
                # Of two merges of the same folders, the first counts.
                if all(folder in self.folders for folder in merge["replaces"]):
                    self.folders[merge["folder"]] = 1 + max(self.folders.pop(folder) for folder in merge["replaces"])

    @staticmethod
    def exists(spark, path: str) -> bool:
        return path_exists(spark, f"{path}/applied")

    @cached_property
    def applied(self) -> DataFrame:
        """Which run applied each batch, and the report months the run touched: ``run, batch_id, report_month``."""
        return self.spark.read.parquet(f"{self.path}/applied")

    def __getattr__(self, name: str) -> DataFrame:
        table = "dim_product" if name == "dim_product_full" else name
        if table not in WAREHOUSE_TABLES:
            raise AttributeError(name)
        runs = list(self.folders) if table in FACT_TABLES else self._runs[-1:]
        # The schema is stored apart: a run that adds no facts leaves no files to read it from.
        schema = self.spark.read.parquet(f"{self.path}/schemas/{table}").schema
        found = self.spark.read.schema(schema).option("basePath", f"{self.path}/{table}").parquet(
            *[f"{self.path}/{table}/run={run}" for run in runs])
        return found.select(schema.names)

    def facts(self, table: str, folders: list[str] | None = None) -> DataFrame:
        """A fact table with the folder that each row lies in as ``run``, over the given folders or all."""
        schema = self.spark.read.parquet(f"{self.path}/schemas/{table}").schema
        return self.spark.read.schema(schema.add("run", "string")).option("basePath", f"{self.path}/{table}").parquet(
            *[f"{self.path}/{table}/run={folder}" for folder in folders or self.folders])

    def rewrite_facts(self, run: str, folders: list[str], change: Callable[[str, DataFrame], DataFrame]) -> None:
        """Replace the rows of some folders by what ``change`` makes of each table's rows, in a single switch at the end."""
        self._replace_folders(folders, f"{run}-rewritten", change)

    def _replace_folders(self, old: list[str], new: str, change: Callable = lambda table, rows: rows) -> None:
        for table in FACT_TABLES:
            names = self.spark.read.parquet(f"{self.path}/schemas/{table}").columns
            # Years are kept together in few files, but a large year is split over several tasks.
            rows = change(table, self.facts(table, old)).select(names).hint("rebalance", F.col("order_year"))
            rows.write.partitionBy("order_year").parquet(f"{self.path}/{table}/run={new}")
        self.spark.createDataFrame([(new, old)], "folder string, replaces array<string>").coalesce(1).write.mode("append").parquet(f"{self.path}/merged")
        merges = 1 + max(self.folders[folder] for folder in old)
        self.folders = {folder: n for folder, n in self.folders.items() if folder not in old} | {new: merges}

    def merge_runs(self, run: str) -> None:
        """Merge the fact folders of each level that holds too many; ``run`` names the new folders."""
        for level in range(max(self.folders.values()) + 1):
            small = [folder for folder, merges in self.folders.items() if merges == level]
            if len(small) < self.MERGE_AFTER:
                continue
            self._replace_folders(small, f"{run}-merged{level}")
