"""Shared, lazily built layers of one data folder: confirmed feed and staged tables.

Many jobs start from the same staged batches. A ``FeedLayers`` object builds
each layer once per session and data folder and checkpoints it to the shared
checkpoint folder, the way a team materialises its staging schema once and
queries it many times. Checkpoints cut the lineage, so plans stacked on top
stay shallow and survive lost executors without recomputing the feed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans import staging
from orderlake.session import folder_stamp, materialize
from orderlake.sources import ledger as ledger_src
from orderlake.sources.tables import read_table

_LAYERS: dict[tuple, "FeedLayers"] = {}


def _keep(df: DataFrame) -> DataFrame:
    return materialize(df)


class FeedLayers:
    """Confirmed feed of a data folder and its five staged tables, built lazily."""

    def __init__(self, spark: SparkSession, data_dir: str, raw: DataFrame | None = None,
                 ledger: DataFrame | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self._raw = raw
        self._ledger = ledger

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def ledger(self) -> DataFrame:
        return self._ledger if self._ledger is not None else self.table("load_ledger")

    @cached_property
    def raw(self) -> DataFrame:
        return self._raw if self._raw is not None else self.table("order_lines_raw")

    @cached_property
    def batches(self) -> DataFrame:
        """Confirmed batches with ledger position and effective date."""
        return _keep(ledger_src.confirmed_batches(self.ledger))


    @cached_property
    def lines(self) -> DataFrame:
        """Confirmed raw lines (text)."""
        return ledger_src.confirmed_raw_lines(self.raw, self.ledger)

    @cached_property
    def typed(self) -> DataFrame:
        """Typed confirmed lines; not stored, so each staged table scans only its columns."""
        return staging.typed_lines(self.lines)

    @cached_property
    def items_latest(self) -> DataFrame:
        """Latest copy of each line per batch, shared by line and supplier staging."""
        return _keep(staging.latest_items(self.typed).select(
            "load_batch_id", "order_item_id", "order_id", "product_card_id", "department_id",
            "order_item_quantity", "order_item_product_price", "order_item_discount",
            "order_item_discount_rate", "order_item_total", "order_item_profit_ratio", "department_name",
            "market", "late_delivery_risk", "order_profit_per_order", "sales"))

    @cached_property
    def stg_orders(self) -> DataFrame:
        return _keep(staging.stage_orders(self.typed, staging.chosen_lines("stg_orders", self.lines)))

    @cached_property
    def stg_order_items(self) -> DataFrame:
        """A projection of the stored latest lines (plus line profit), not stored again."""
        return staging.stage_order_items(self.typed, self.items_latest)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return _keep(staging.stage_customers(self.typed, staging.chosen_lines("stg_customers", self.lines)))

    @cached_property
    def stg_products(self) -> DataFrame:
        return _keep(staging.stage_products(self.typed, staging.chosen_lines("stg_products", self.lines)))

    @cached_property
    def stg_suppliers(self) -> DataFrame:
        return _keep(staging.stage_suppliers(self.typed, self.items_latest))

    def staged(self) -> dict[str, DataFrame]:
        # Tables that need none of the others are built side by side, since the last tasks of one leave most of a cluster idle.
        self.typed
        with ThreadPoolExecutor() as pool:
            list(pool.map(partial(getattr, self), ["stg_orders", "stg_order_items", "stg_customers", "stg_products"]))
        return {"stg_orders": self.stg_orders, "stg_order_items": self.stg_order_items,
                "stg_customers": self.stg_customers, "stg_products": self.stg_products,
                "stg_suppliers": self.stg_suppliers}

    def batch_ids(self) -> DataFrame:
        return self.batches.select(F.col("batch_id").alias("load_batch_id"))


def feed_layers(spark: SparkSession, data_dir: str) -> FeedLayers:
    """The session's shared layers for the tables that ``data_dir`` holds now."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), folder_stamp(spark, data_dir))
    if key not in _LAYERS:
        _LAYERS[key] = FeedLayers(spark, data_dir)
    return _LAYERS[key]


class StagedBatches:
    """Staged tables of earlier batches plus newly landed ones, as one set of layers.

    A daily load stages and checks only its new batches; the staged tables of
    earlier batches are reused as they are. Batch order and effective dates
    come from the combined ledger.
    """

    def __init__(self, spark: SparkSession, data_dir: str, parts: list[FeedLayers], ledger: DataFrame):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.parts = parts
        self.ledger = ledger

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def batches(self) -> DataFrame:
        return _keep(ledger_src.confirmed_batches(self.ledger))

    def _union(self, name: str) -> DataFrame:
        frames = [getattr(p, name) for p in self.parts]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    @cached_property
    def stg_orders(self) -> DataFrame:
        return self._union("stg_orders")

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return self._union("stg_order_items")

    @cached_property
    def stg_customers(self) -> DataFrame:
        return self._union("stg_customers")

    @cached_property
    def stg_products(self) -> DataFrame:
        return self._union("stg_products")

    @cached_property
    def stg_suppliers(self) -> DataFrame:
        return self._union("stg_suppliers")

    def staged(self) -> dict[str, DataFrame]:
        return {"stg_orders": self.stg_orders, "stg_order_items": self.stg_order_items,
                "stg_customers": self.stg_customers, "stg_products": self.stg_products,
                "stg_suppliers": self.stg_suppliers}

    def batch_ids(self) -> DataFrame:
        return self.batches.select(F.col("batch_id").alias("load_batch_id"))
