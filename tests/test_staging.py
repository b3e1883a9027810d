import datetime as dt

from orderlake.plans.staging import duplicate_feed_lines
from orderlake.schemas import FEED_FIELDS, LANDING_FIELDS

SCHEMA = ", ".join([f"{c} {'long' if c == 'id' else 'timestamp' if c == 'ingestion_ts' else 'string'}"
                    for c in LANDING_FIELDS] + [f"{c} string" for c in FEED_FIELDS])


def _line(row_id, batch, item, day, **fields):
    values = {f: None for f in FEED_FIELDS}
    values.update(order_item_id=item, **fields)
    return (row_id, batch, "f.csv", dt.datetime(2020, 1, day), *[values[f] for f in FEED_FIELDS])


def test_duplicate_lines_detect_differences_field_by_field(spark):
    rows = [
        _line(1, "b1", "10", 1, type="DEBIT"), _line(2, "b2", "10", 2, type="DEBIT"),         # same copies
        _line(3, "b1", "11", 1, type="x"), _line(4, "b2", "11", 2, sales="x"),                # NULL changes field
        _line(5, "b1", "12", 1, sales=""), _line(6, "b1", "12", 3, sales=None),               # empty vs NULL
        _line(7, "b1", "13", 1), _line(8, "b1", " 14.0", 1), _line(9, "b2", "14", 1),         # single, typed key
    ]
    lines = spark.createDataFrame(rows, SCHEMA)
    got = {r["order_item_id"]: (r["copies"], r["batches"], r["first_batch_id"], r["last_batch_id"], r["differs"])
           for r in duplicate_feed_lines(lines).collect()}
    assert got == {10: (2, 2, "b1", "b2", False), 11: (2, 2, "b1", "b2", True), 12: (2, 1, "b1", "b1", True),
                   14: (2, 2, "b1", "b2", True)}


def test_order_delay_flag_and_margin(spark):
    from decimal import Decimal

    from orderlake.plans.staging import stage_orders, typed_lines

    def order(i, order_id, real, scheduled, sales, profit):
        return _line(i, "b", str(i), i, order_id=order_id, days_for_shipping_real=real,
                     days_for_shipment_scheduled=scheduled, sales=sales, order_profit_per_order=profit)

    rows = [order(1, "31", "2", "6", "80.50", "-12.35"), order(2, "32", "6", "2", "0.00", "4"),
            order(3, "33", "4", "4", None, "9.99"), order(4, "34", "1", None, "12.5", "12.5"),
            order(5, "31.0", "9", "1", "1", "1")]
    got = {r["order_id"]: (r["delivery_delay_days"], r["is_late_flag"], r["profit_margin_pct"])
           for r in stage_orders(typed_lines(spark.createDataFrame(rows, SCHEMA))).collect()}
    # Order 31 keeps its first line; without sales there is no margin.
    assert got == {31: (-4, 0, Decimal("-0.1534")), 32: (4, 1, None), 33: (0, 0, None), 34: (None, None, Decimal("1.0000"))}


def test_supplier_margin_is_rounded_once(spark):
    from decimal import Decimal

    from orderlake.plans.staging import stage_suppliers, typed_lines

    # 30862.49 / 250000 is 0.12344996; cut to six places first it would round up.
    rows = [_line(i, "b", str(i), 1, order_id=str(i), department_id="3", department_name="Golf", late_delivery_risk=str(i // 4),
                  sales="250000", order_profit_per_order="30862.49") for i in range(1, 5)]
    row = stage_suppliers(typed_lines(spark.createDataFrame(rows, SCHEMA))).first()
    assert (row.on_time_rate, row.avg_profit_margin, row.performance_tier) == (Decimal("0.7500"), Decimal("0.1234"), "silver")


def test_typing_rejects_count_present_values_only(spark):
    from orderlake.plans.staging import feed_type_rejects

    rows = [_line(1, "b", "3.0", 1, order_item_quantity="3.0", sales="NaN", order_date="2/30/2016 10:00"),
            _line(2, "b", "x", 1, order_item_quantity="3.5", sales="", order_date="1/5/2016 7:05"),
            _line(3, "b", None, 1)]
    got = {r["column_name"]: (r["values_present"], r["values_rejected"])
           for r in feed_type_rejects(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got["order_item_id"] == (2, 1)
    assert got["order_item_quantity"] == (2, 1)
    assert got["sales"] == (2, 2)
    assert got["order_date"] == (2, 1)
    assert got["latitude"] == (0, 0)
    assert len(got) == 27


def test_supplier_tiers_at_their_boundaries(spark):
    from pyspark.sql import functions as F

    from orderlake.plans.staging import performance_tier

    df = spark.createDataFrame([(0.4999,), (0.5,), (0.6499,), (0.65,), (0.7999,), (0.8,), (None,)], "s double")
    got = [r[0] for r in df.select(performance_tier(F.col("s").cast("decimal(8,4)"))).collect()]
    assert got == ["bronze", "silver", "silver", "gold", "gold", "platinum", None]


def test_replaced_tables_are_noticed(spark, small_dir, tmp_path):
    import shutil

    from orderlake import entrypoints as q

    for table in ("order_lines_raw", "load_ledger"):
        shutil.copyfile(f"{small_dir}/{table}.parquet", tmp_path / f"{table}.parquet")
    before = q.stage_batches(spark, str(tmp_path)).count()
    ledger = spark.read.parquet(f"{small_dir}/load_ledger.parquet")
    ledger.where("false").coalesce(1).write.parquet(str(tmp_path / "new"))
    shutil.copyfile(next((tmp_path / "new").glob("part-*")), tmp_path / "load_ledger.parquet")
    assert before > 0 and q.stage_batches(spark, str(tmp_path)).count() == 0


def test_lines_are_chosen_before_they_are_typed(spark):
    from orderlake.plans import staging

    rows = [_line(1, "b", "1", 2, order_id="7", customer_id="5", product_card_id="3", order_date="1/2/2016 3:04", sales="2"),
            _line(2, "b", "2", 1, order_id="7.0", customer_id=" 5", product_card_id="3.0", order_date="1/3/2016 3:04", sales="x"),
            _line(3, "b", "3", 1, order_id="no number", customer_id=None, product_card_id="", order_date="13/1/2016 3:04"),
            _line(4, "b", "4", 1, order_id=None, customer_id="x", product_card_id=None), _line(5, "c", "5", 1, order_id="7", customer_id="5", product_card_id="3")]
    lines = spark.createDataFrame(rows, SCHEMA)
    typed = staging.typed_lines(lines)
    for name, stage in (("stg_orders", staging.stage_orders), ("stg_customers", staging.stage_customers), ("stg_products", staging.stage_products)):
        assert sorted(map(str, stage(typed, staging.chosen_lines(name, lines)).collect())) == sorted(map(str, stage(typed).collect()))
    plan = staging.stage_orders(typed, staging.chosen_lines("stg_orders", lines))._jdf.queryExecution().executedPlan().toString()
    assert "gettimestamp" in plan.split("WindowGroupLimit")[0] and "gettimestamp" not in plan.split("WindowGroupLimit", 1)[1]


def test_staged_tables_are_built_side_by_side(spark, small_dir, monkeypatch):
    from threading import Barrier

    from orderlake.plans import layers

    # Every one of the first four tables waits for the others.
    together, kept = Barrier(4), []

    def keep(df):
        kept.append(df)
        if len(kept) <= 4:
            together.wait(60)
        return df

    monkeypatch.setattr(layers, "_keep", keep)
    staged = layers.FeedLayers(spark, small_dir).staged()
    assert len(kept) == 5 and len(staged) == 5
