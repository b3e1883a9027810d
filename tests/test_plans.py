"""Physical-plan properties that keep the jobs scalable.

No Python evaluation in the relational queries, no single-partition exchange
(a global window or sort over everything), and top-1 de-duplication planned
with a partial group limit before its shuffle.
"""

import datetime as dt
import re

import pytest

from orderlake import entrypoints as q
from orderlake.plans import marts, staging
from orderlake.plans.dimension_checks import as_of_customer_lookup
from orderlake.plans.reconciliation import stale_order_facts

# Built from the layer below them, not read back from a stored table.
PLANS = {
    "staged orders": lambda wh: staging.stage_orders(wh.layers.typed),
    "staged customers": lambda wh: staging.stage_customers(wh.layers.typed),
    "staged suppliers": lambda wh: staging.stage_suppliers(wh.layers.typed),
    "supplier mart": marts.mart_supplier_performance,
    "route mart": marts.mart_route_efficiency,
    "product mart": marts.mart_inventory_velocity,
    "risk mart": marts.mart_late_delivery_risk,
    "order versions": lambda wh: as_of_customer_lookup(wh.orders, wh.dim_customer),
    "fact outcomes": lambda wh: wh.fact_load_rejects(),
    "merge counts": lambda wh: wh.dimension_merge_counts(),
    "stale facts": stale_order_facts,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANS)
def test_plan_has_no_python_and_no_single_partition(spark, small_dir, name):
    plan = _plan(PLANS[name](q.warehouse(spark, small_dir)))
    assert "Exchange" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan


def test_one_month_reads_one_year_and_its_days(spark, small_dir, tmp_path):
    wh = q.warehouse(spark, small_dir)
    path = str(tmp_path / "fct_shipments")
    wh.fct_shipments.write.partitionBy("order_year").parquet(path)

    class Stored:
        fct_shipments = spark.read.parquet(path)
        dim_shipping_mode, dim_geography = wh.dim_shipping_mode, wh.dim_geography

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = _plan(marts.mart_route_efficiency(Stored, [dt.date(2016, 3, 1)]))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert re.search(r"PartitionFilters: \[[^]]*order_year", plan)
    assert "GreaterThanOrEqual(order_date_key,20160301)" in plan


def test_dedup_is_limited_before_the_shuffle(spark, small_dir):
    from orderlake.plans import staging

    layers = q._layers(spark, small_dir)
    plan = staging.stage_orders(layers.typed)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
