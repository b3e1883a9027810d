from pyspark.sql import functions as F

from orderlake import entrypoints as q
from orderlake.plans import staging
from orderlake.plans.quality import Rule, evaluate_rules, publishable_batches, quality_summary, violations
from orderlake.schemas import FEED_FIELDS


def _targets(spark):
    orders = spark.createDataFrame([
        ("b1", 1, "Standard Class", 3, 1), ("b1", 2, "std", 3, 0), ("b1", None, "second class ", 70, 1),
        ("b1", 2, None, None, 2), ("b2", 9, "Same Day", 1, 0)],
        "load_batch_id string, order_id long, shipping_mode string, days int, late int")
    items = spark.createDataFrame([("b1", 10, 1), ("b1", 11, 5), ("b1", 12, None), ("b2", 13, 9)],
                                  "load_batch_id string, order_item_id long, order_id long")
    return {"stg_orders": orders, "stg_order_items": items}


def _by_rule(rows):
    return {(r["batch_id"], r["rule_name"]): (r["rows_checked"], r["rows_failed"], r["passed"]) for r in rows}


def test_each_check_type(spark):
    rules = [
        Rule("nn", "stg_orders", "order_id", "not_null", "critical"),
        Rule("uq", "stg_orders", "order_id", "unique", "warning"),
        Rule("rg", "stg_orders", "days", "range", "warning", min_value=0, max_value=60),
        Rule("av", "stg_orders", "shipping_mode", "accepted_values", "critical",
             accepted_values=("Standard Class", "Second Class", "Same Day")),
        Rule("av_int", "stg_orders", "late", "accepted_values", "critical", accepted_values=("0", "1")),
        Rule("rc", "stg_orders", None, "row_count", "critical", min_rows=2),
        Rule("ref", "stg_order_items", "order_id", "referential", "critical", ref_table="stg_orders",
             ref_column="order_id"),
        Rule("cu", "stg_orders", None, "custom", "warning", expression="days < 10"),
        Rule("rx", "stg_orders", "shipping_mode", "regex", "warning", pattern="^[A-Z]"),
        Rule("bad", "stg_orders", "order_id", "no_such_check", "critical"),
        Rule("bad_expr", "stg_orders", None, "custom", "warning", expression="no_such_column > 1"),
    ]
    batches = spark.createDataFrame([("b1",), ("b2",), ("b3",)], "load_batch_id string")
    got = _by_rule(evaluate_rules(rules, _targets(spark), batches).collect())
    assert got[("b1", "nn")] == (4, 1, False)
    assert got[("b1", "uq")] == (4, 2, False)          # one NULL and one repeat
    assert got[("b1", "rg")] == (4, 1, False)          # NULL passes
    assert got[("b1", "av")] == (4, 1, False)          # 'std' fails; case and trailing space ignored
    assert got[("b1", "av_int")] == (4, 1, False)      # 2 is not accepted
    assert got[("b2", "rc")] == (1, 1, False)
    assert got[("b1", "rc")] == (4, 0, True)
    assert got[("b1", "ref")] == (3, 2, False)         # NULL and missing parent are orphans
    assert got[("b2", "ref")] == (1, 0, True)
    assert got[("b1", "cu")] == (4, 1, False)          # NULL passes a custom predicate
    assert got[("b1", "rx")] == (4, 2, False)          # two modes start lower-case
    assert got[("b1", "bad")] == (0, 1, False)
    assert got[("b1", "bad_expr")] == (0, 1, False)
    assert got[("b3", "nn")] == (0, 0, True)           # empty batch: nothing checked
    assert got[("b3", "rc")] == (0, 1, False)


def test_summary_and_gate(spark):
    rules = [Rule("nn", "stg_orders", "order_id", "not_null", "critical"),
             Rule("cu", "stg_orders", None, "custom", None, expression="days < 10")]
    batches = spark.createDataFrame([("b1",), ("b2",)], "load_batch_id string")
    results = evaluate_rules(rules, _targets(spark), batches)
    summary = {r["batch_id"]: r for r in quality_summary(results, batches).collect()}
    assert summary["b1"]["critical_failures"] == 1 and summary["b1"]["warning_failures"] == 1
    assert summary["b2"]["overall_pass_rate"] == 1.0
    gate = {r["batch_id"]: (r["publish"], r["blocking_rules"]) for r in
            publishable_batches(quality_summary(results, batches)).collect()}
    assert gate == {"b1": (False, 1), "b2": (True, 0)}


def test_rules_that_fail_while_running_fail_alone(spark):
    rules = [
        Rule("good", "stg_orders", "order_id", "not_null", "critical"),
        Rule("text_range", "stg_orders", "shipping_mode", "range", "warning", min_value=0),
        Rule("bad_cast", "stg_orders", None, "custom", "warning", expression="CAST(shipping_mode AS int) > 0"),
        Rule("bad_pattern", "stg_orders", "shipping_mode", "regex", "warning", pattern="(["),
        Rule("also_good", "stg_orders", None, "row_count", "critical", min_rows=2)]
    rows = evaluate_rules(rules, _targets(spark), spark.createDataFrame([("b1",)], "load_batch_id string")).collect()
    got = _by_rule(rows)
    assert got[("b1", "good")] == (4, 1, False) and got[("b1", "also_good")] == (4, 0, True)
    assert {got[("b1", r)] for r in ("text_range", "bad_cast", "bad_pattern")} == {(0, 1, False)}


def test_reference_that_does_not_convert_fails_alone(spark):
    orders = spark.createDataFrame([("b", 1, "x"), ("b", 2, "2")], "load_batch_id string, order_id long, note string")
    items = spark.createDataFrame([("b", 1), ("b", 3)], "load_batch_id string, order_id long")
    rules = [Rule("text", "stg_orders", "note", "referential", "critical", ref_table="stg_order_items", ref_column="order_id"),
             Rule("ids", "stg_order_items", "order_id", "referential", "critical", ref_table="stg_orders", ref_column="order_id"),
             Rule("filled", "stg_orders", "note", "not_null", "warning")]
    got = {r.rule_name: (r.rows_checked, r.rows_failed) for r in evaluate_rules(
        rules, {"stg_orders": orders, "stg_order_items": items}, orders.select("load_batch_id")).collect()}
    assert got == {"text": (0, 1), "ids": (2, 1), "filled": (2, 0)}


def test_violations_are_the_rows_that_the_rules_count(spark, small_dir):
    found = q.quality_violations(spark, small_dir)
    counts = {(r.batch_id, r.rule_name): r["count"] for r in found.groupBy("batch_id", "rule_name").count().collect()}
    results = q.run_quality_rules(spark, small_dir).where("check_type <> 'row_count' AND rows_failed > 0").collect()
    assert counts and counts == {(r.batch_id, r.rule_name): r.rows_failed for r in results}


def test_violations_show_the_text_as_sent(spark):
    # Made-up lines: the key, three fields, and everything else empty.
    sent = [(1, "7", "x", "0"), (2, "7", "5", "1"), (3, "8", "99", "1"), (4, None, "4", "1"), (5, "9", "4", "2")]
    fields = ["order_id", "days_for_shipping_real", "late_delivery_risk"]
    lines = spark.createDataFrame([(i, "b1", "f.csv", *rest) for i, *rest in sent], ["id", "load_batch_id", "source_file", *fields]).select(
        "id", "load_batch_id", "source_file", F.timestamp_seconds("id").alias("ingestion_ts"),
        *[F.col(f) if f in fields else F.lit(None).cast("string").alias(f) for f in FEED_FIELDS])
    orders = staging.stage_orders(staging.typed_lines(lines))
    rules = [Rule("days known", "stg_orders", "days_for_shipping_real", "not_null", "critical"),
             Rule("days in range", "stg_orders", "days_for_shipping_real", "range", "warning", max_value=60),
             Rule("days unique", "stg_orders", "days_for_shipping_real", "unique", None),
             Rule("delay known", "stg_orders", "delivery_delay_days", "not_null", "warning"),
             Rule("two rows", "stg_orders", None, "row_count", "critical", min_rows=20),
             Rule("risk", "stg_orders", None, "custom", "warning", expression="late_delivery_risk < 2"),
             Rule("broken", "stg_orders", None, "custom", "warning", expression="missing > 2")]
    tables = {"stg_orders": orders}
    results = evaluate_rules(rules, tables, spark.createDataFrame([("b1",)], "load_batch_id string"))
    found = violations(rules, results, tables, {"stg_orders": staging.with_origin("stg_orders", orders, lines)})
    assert sorted((r.rule_name, r.raw_id, r.raw_value) for r in found.where("rule_name <> 'delay known'").collect()) == [
        ("days in range", 3, "99"), ("days known", 1, "x"), ("days unique", 1, "x"), ("days unique", 5, "4"), ("risk", 5, None)]
    assert {r.raw_value for r in found.where("rule_name = 'delay known'").collect()} == {None}
    assert found.where("rule_name = 'delay known'").count() == 4
