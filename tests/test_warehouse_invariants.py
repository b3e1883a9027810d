import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake import entrypoints as q
from orderlake.plans import marts
from orderlake.plans.dimension_checks import customer_dimension_integrity


@pytest.fixture(scope="module")
def wh(spark, small_dir):
    return q.warehouse(spark, small_dir)


def test_every_staged_row_has_one_outcome(spark, small_dir, wh):
    rejects = wh.fact_load_rejects()
    staged_orders = wh.layers.stg_orders.groupBy("load_batch_id").count()
    staged_items = wh.layers.stg_order_items.groupBy("load_batch_id").count()
    sums = rejects.groupBy("load_batch_id", "fact_table").agg(F.sum("rows").alias("n"))
    for table, staged in (("fct_orders", staged_orders), ("fct_shipments", staged_orders),
                          ("fct_order_items", staged_items)):
        got = {r["load_batch_id"]: r["n"] for r in sums.where(F.col("fact_table") == table).collect()}
        assert got == {r["load_batch_id"]: r["count"] for r in staged.collect()}
    written = rejects.where("outcome = 'written' AND fact_table = 'fct_orders'").agg(F.sum("rows")).first()[0]
    assert written == wh.fct_orders.count()


def test_fact_keys_are_unique(wh):
    for name, key in (("fct_orders", "order_id"), ("fct_order_items", "order_item_id"),
                      ("fct_shipments", "order_id")):
        df = wh.table(name)
        assert df.count() == df.select(key).distinct().count()


def test_replayed_customer_history_keeps_its_laws(spark, small_dir, wh):
    initial_problems = customer_dimension_integrity(wh.layers.table("customer_versions")).where(
        F.col("problem").isin("multiple_current", "no_current", "overlap"))
    assert initial_problems.count() == 0
    problems = customer_dimension_integrity(wh.dim_customer).where(
        F.col("problem").isin("multiple_current", "no_current", "overlap", "open_closed", "bad_interval"))
    assert problems.count() == 0
    keys = wh.dim_customer.select("customer_key")
    assert keys.count() == keys.distinct().count()


def test_replay_twice_gives_the_same_rows(spark, small_dir):
    from orderlake.plans.layers import FeedLayers
    from orderlake.plans.warehouse import Warehouse

    a = Warehouse(FeedLayers(spark, small_dir)).dim_customer
    b = Warehouse(FeedLayers(spark, small_dir)).dim_customer
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_multi_month_build_equals_single_month_builds(wh):
    months = [r[0] for r in marts.mart_supplier_performance(wh).select("report_month").distinct().orderBy(
        "report_month").limit(3).collect()]
    together = marts.mart_supplier_performance(wh, months)
    alone = None
    for m in months:
        one = marts.mart_supplier_performance(wh, [m])
        alone = one if alone is None else alone.unionByName(one)
    assert together.exceptAll(alone).count() == 0 and alone.exceptAll(together).count() == 0


def test_rfm_quintiles_are_balanced(wh):
    mart = marts.mart_customer_segment_value(wh)
    sizes = mart.groupBy("report_month", "f_score").count().groupBy("report_month").agg(
        (F.max("count") - F.min("count")).alias("spread"), F.count("*").alias("buckets"))
    assert sizes.where("spread > 1").count() == 0


def test_backfill_counts_match_the_marts(spark, small_dir, wh):
    start, end = dt.date(2016, 1, 1), dt.date(2016, 6, 30)
    counts = marts.backfill_counts(wh, start, end)
    assert counts.count() == 5 * 6
    direct = marts.mart_inventory_velocity(wh).where(F.col("report_month").between(start, end)).count()
    got = counts.where("mart_name = 'mart_inventory_velocity'").agg(F.sum("rows")).first()[0]
    assert got == direct
    with pytest.raises(ValueError):
        marts.backfill_counts(wh, end, start)


def test_rfm_scores_are_digits_one_to_five(wh):
    mart = marts.mart_customer_segment_value(wh)
    bad = mart.where(~F.col("rfm_score").rlike("^[1-5]{3}$") | ~F.col("r_score").between(1, 5)
                     | ~F.col("f_score").between(1, 5) | ~F.col("m_score").between(1, 5))
    assert bad.count() == 0


def test_surrogate_keys_are_distinct(wh):
    for name, key in (("dim_customer", "customer_key"), ("dim_supplier", "supplier_key"),
                      ("dim_product", "product_key"), ("dim_geography", "geography_key")):
        df = wh.table(name)
        assert df.select(key).distinct().count() == df.count(), name


def test_score_matrix_has_one_column_per_month(spark, small_dir):
    card = q.supplier_scorecard(spark, small_dir)
    matrix = q.supplier_score_matrix(spark, small_dir)
    months = card.select("report_month").distinct().count()
    assert len(matrix.columns) == months + 2
    assert matrix.count() == card.select("supplier_id").distinct().count()


def test_continuing_from_earlier_batches_equals_a_full_build(spark, data_root):
    import os

    from orderlake.plans.layers import FeedLayers
    from orderlake.plans.warehouse import Warehouse

    path = os.path.join(data_root, "sf0.01")
    layers = FeedLayers(spark, path)
    ordered = [r["batch_id"] for r in layers.batches.orderBy("batch_seq").collect()]
    assert len(ordered) >= 2
    head = spark.createDataFrame([(b,) for b in ordered[:-1]], "load_batch_id string")
    tail = spark.createDataFrame([(ordered[-1],)], "load_batch_id string")
    full = Warehouse(layers)
    step = Warehouse(layers, tail, previous=Warehouse(layers, head))
    for name in ("dim_date", "dim_product", "dim_customer", "dim_supplier", "fct_orders", "fct_order_items",
                 "fct_shipments"):
        a, b = full.table(name), step.table(name).select(*full.table(name).columns)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
    # Places keep the values of the batch that first inserted them, so only keys and names must agree.
    keys = ["geography_key", "order_country", "order_state", "order_city"]
    a, b = full.dim_geography.select(*keys), step.dim_geography.select(*keys)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    ra = full.fact_load_rejects().where(F.col("load_batch_id") == ordered[-1])
    rb = step.fact_load_rejects()
    assert ra.exceptAll(rb).count() == 0 and rb.exceptAll(ra).count() == 0


def test_merge_adds_one_version_per_new_or_changed_customer(spark, data_root):
    import os

    path = os.path.join(data_root, "sf0.01")
    changes = q.classify_customer_changes(spark, path)
    merged = q.merge_dim_customer(spark, path)
    initial = q._layers(spark, path).table("customer_versions")
    layers = q._layers(spark, path)
    latest = layers.batches.orderBy(F.col("batch_seq").desc()).first()
    current_from = initial.where("is_current = 1").groupBy("customer_id").agg(F.max("effective_from").alias("f0"))
    changed = changes.where("change = 'changed'").join(current_from, "customer_id").where(
        F.col("f0") < F.lit(latest["effective_date"])).count()
    new = changes.where("change = 'new'").count()
    assert merged.count() == initial.count() + new + changed
    untouched = changes.where("change = 'unchanged'").select("customer_id").union(
        initial.select("customer_id").subtract(changes.select("customer_id")))
    cols = initial.columns
    before = initial.join(untouched, "customer_id", "left_semi").select(*cols)
    after = merged.join(untouched, "customer_id", "left_semi").select(*cols)
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
