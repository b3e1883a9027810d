import datetime as dt
import random

from pyspark.sql import functions as F

from orderlake.plans import late_risk_model as m
from orderlake.session import materialize


def _features(spark, n=600, seed=1):
    # Made-up orders where lateness follows the mode and the scheduled days.
    rng = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        mode = rng.choice(["Standard Class", "Second Class", "First Class", "Same Day"])
        days = rng.randint(0, 6)
        late = 1 if (mode in ("First Class", "Second Class") or days >= 5) and rng.random() < 0.9 else 0
        rows.append((i, mode, rng.choice(["East", "West"]), rng.choice(["Consumer", "Corporate"]),
                     rng.choice(["Rods", "Reels", None]), days, rng.randint(1, 5), late))
    mart = spark.createDataFrame(rows, "order_id long, shipping_mode string, order_region string, "
                                       "customer_segment string, product_category string, "
                                       "days_for_shipment_scheduled int, order_item_quantity long, "
                                       "actual_is_late int")
    return m.late_model_features(mart)


def test_fingerprint_example(spark):
    rows = [(i, 1 if i <= 70 else 0, True) for i in range(1, 201)]
    features = spark.createDataFrame(rows, "order_id long, label int, trainable boolean")
    fp = m.model_data_fingerprint(features).first()
    assert (fp["rows"], fp["late"], fp["max_order_id"]) == (200, 70, 200)
    assert fp["model_version"] == "rf_v1_d2b86024"


def test_split_is_exact_and_reproducible(spark):
    f = _features(spark)
    split = m.stratified_holdout_split(f, 0.2, 42)
    counts = {(r["label"], r["split"]): r["count"] for r in split.groupBy("label", "split").count().collect()}
    per_label = {lab: counts.get((lab, "train"), 0) + counts.get((lab, "test"), 0) for lab in (0, 1)}
    for lab, n in per_label.items():
        assert counts.get((lab, "test"), 0) == int(0.2 * n + 0.5)
    again = m.stratified_holdout_split(f.repartition(7), 0.2, 42)
    assert split.exceptAll(again).count() == 0
    other = m.stratified_holdout_split(f, 0.2, 7)
    assert split.exceptAll(other).count() > 0


def test_forest_learns_and_round_trips(spark, tmp_path):
    f = _features(spark)
    split = m.stratified_holdout_split(f)
    trained, metrics = m.train(f, split, "rf_v1_test", num_trees=20, max_depth=5)
    row = metrics.first()
    test = f.join(split.where("split = 'test'").select("order_id"), "order_id")
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert row["accuracy"] >= majority
    path = str(tmp_path / "model")
    trained.save(path)
    loaded = m.TrainedModel.load(path)
    assert loaded.version == "rf_v1_test"
    a = m.score(trained, f).select("order_id", "predicted_risk_score")
    b = m.score(loaded, f).select("order_id", "predicted_risk_score")
    assert a.exceptAll(b).count() == 0
    unseen = f.withColumn("shipping_mode", F.lit("Express Freight"))
    assert m.score(loaded, unseen).where(F.col("predicted_risk_score").isNull()).count() == 0


def test_training_rows_are_spread_over_tasks(spark, monkeypatch):
    rows = materialize(_features(spark).where("trainable").coalesce(1))
    assert m.spread(rows, 9) is rows
    # 600 rows with 11 categories and 9 trees make 12,000 numbers.
    shared, used = m.spread(rows, 9, 2000), []
    sizes = shared.groupBy(F.spark_partition_id()).count().agg(F.count("*"), F.max("count")).first()
    assert sizes[0] == 6 and sizes[1] < 200 and same_ids(shared, rows)
    monkeypatch.setattr(m, "spread", lambda known, trees: used.append(known.count()) or known)
    split = m.stratified_holdout_split(rows)
    m.train(rows, split, "rf_v1_test", num_trees=2, max_depth=2)
    assert used == [split.where("split = 'train'").count()]


def test_parts_stay_small_with_all_trees(spark):
    # Made-up orders: 60,000 rows of one category each make 12 million numbers with 200 trees.
    rows = spark.range(0, 60_000, 1, 1).select(F.col("id").alias("order_id"), *[F.lit("same").alias(c) for c in m.CATEGORICAL])
    sizes = m.spread(rows, 200).groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert sizes[0] == 60_000 and sizes[1] < 25_000


def same_ids(a, b):
    return a.select("order_id").exceptAll(b.select("order_id")).count() == b.select("order_id").exceptAll(a.select("order_id")).count() == 0


def test_backtest_learns_from_earlier_years_only(spark):
    # Made-up orders of three years; express orders are late.
    def mart(flipped=None):
        rows = [(i, dt.date(2015 + i % 3, 1 + i % 2 * 6, 1), "First Class" if i % 5 < 2 else "Same Day", 1 + i % 4, int((i % 5 < 2) != (2015 + i % 3 == flipped)))
                for i in range(600)]
        empty = [F.lit(None).cast("string").alias(c) for c in ("order_region", "customer_segment", "product_category")]
        return spark.createDataFrame(rows, "order_id long, report_month date, shipping_mode string, days_for_shipment_scheduled int, actual_is_late int").select(
            "*", *empty, F.lit(1).alias("order_item_quantity"))

    found = {r.report_month: r for r in m.backtest(mart(), num_trees=10, max_depth=4).collect()}
    assert sorted(found) == [dt.date(y, month, 1) for y in (2016, 2017) for month in (1, 7)]
    assert {(r.report_month.year, r.n_train) for r in found.values()} == {(2016, 200), (2017, 400)}
    for r in found.values():
        assert r.tp == r.n_late and r.fp == 0 and r.n_test == 100 and (r.precision, r.recall) == (1, 1)
    # Other labels in 2017 turn hits into misses, but no prediction changes.
    other = {r.report_month: r for r in m.backtest(mart(2017), num_trees=10, max_depth=4).collect()}
    for month, r in found.items():
        assert other[month].tp + other[month].fp == r.tp + r.fp
