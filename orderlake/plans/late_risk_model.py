"""Late-delivery risk model: features, stratified hold-out, random forest, evaluation, scoring.

Everything stays distributed: features are DataFrame columns, the split is a
deterministic hash rank within each class, the forest is ``pyspark.ml``, and
scores are written back by key. Only a handful of scalars (class counts,
means and deviations) reach the driver to parameterise the pipeline.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.numeric import round_to
from orderlake.operators.ranking import row_positions
from orderlake.session import materialize

CATEGORICAL = ["shipping_mode", "order_region", "customer_segment", "product_category"]
NUMERIC = ["days_for_shipment_scheduled", "order_item_quantity"]
UNKNOWN = "Unknown"
VERSION_PREFIX = "rf_v1_"
#: Numbers that one task holds while the forest grows: of each row all its features, and how often every tree draws it.
NUMBERS_A_TASK = 5_000_000


def late_model_features(mart: DataFrame, *also: str) -> DataFrame:
    """Feature rows shared by training and scoring: defaults for missing values, label, trainable flag, and ``also`` other columns."""
    return mart.select(
        "order_id", *also,
        *[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) for c in CATEGORICAL],
        F.coalesce(F.col("days_for_shipment_scheduled"), F.lit(0)).cast("int").alias("days_for_shipment_scheduled"),
        F.coalesce(F.col("order_item_quantity"), F.lit(1)).cast("long").alias("order_item_quantity"),
        F.col("actual_is_late").cast("int").alias("label"),
        F.col("actual_is_late").isin(0, 1).alias("trainable"),
    ).withColumn("trainable", F.coalesce(F.col("trainable"), F.lit(False)))


def stratified_holdout_split(features: DataFrame, test_fraction: float = 0.20, seed: int = 42) -> DataFrame:
    """Exactly round(test_fraction x n) rows of each class go to test, chosen by a seeded hash.

    The choice depends only on the seed and the order id, never on row order or
    partitioning; positions within each class come from a distributed ranking.
    """
    rows = features.where("trainable").select("order_id", "label").withColumn(
        "_h", F.xxhash64(F.lit(seed), F.col("order_id")))
    ranked = row_positions(rows, ["label"], [F.col("_h"), F.col("order_id")], out="_pos", size_out="_n")
    n_test = F.floor(F.col("_n") * F.lit(test_fraction) + F.lit(0.5))
    return ranked.select("order_id", "label",
                         F.when(F.col("_pos") <= n_test, "test").otherwise("train").alias("split"))


def model_data_fingerprint(features: DataFrame) -> DataFrame:
    """One row: labelled rows, late rows, largest order id and the derived model version."""
    rows = features.where("trainable")
    agg = rows.agg(F.count(F.lit(1)).cast("long").alias("rows"),
                   F.count_if(F.col("label") == 1).cast("long").alias("late"),
                   F.max("order_id").cast("long").alias("max_order_id"))
    text = F.concat_ws("_", F.col("rows").cast("string"), F.col("late").cast("string"),
                       F.col("max_order_id").cast("string"))
    return agg.withColumn("model_version", F.concat(F.lit(VERSION_PREFIX), F.substring(F.md5(text), 1, 8)))


def _probability_of_late() -> Column:
    return vector_to_array(F.col("probability")).getItem(1)


def _metrics(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and F1 of the late class from confusion counts (0 on 0/0)."""
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))

    def safe(num: Column, den: Column) -> Column:
        return F.when(den == 0, F.lit(0.0)).otherwise(num / den)

    precision, recall = safe(tp, tp + fp), safe(tp, tp + fn)
    return counts.select(
        "*", F.bround(safe(tp + tn, tp + fp + tn + fn), 4).alias("accuracy"),
        F.bround(precision, 4).alias("precision"), F.bround(recall, 4).alias("recall"),
        F.bround(safe(2 * precision * recall, precision + recall), 4).alias("f1"))


def confusion(model: PipelineModel, rows: DataFrame, *by: str) -> DataFrame:
    """tp, fp, tn, fn of the model on labelled rows at threshold 0.5, over all rows or ``by`` some columns."""
    scored = model.transform(rows).withColumn("_pred", (_probability_of_late() >= 0.5).cast("int"))
    label, pred = F.col("label"), F.col("_pred")
    return scored.groupBy(*by).agg(
        F.count_if((label == 1) & (pred == 1)).cast("long").alias("tp"),
        F.count_if((label == 0) & (pred == 1)).cast("long").alias("fp"),
        F.count_if((label == 0) & (pred == 0)).cast("long").alias("tn"),
        F.count_if((label == 1) & (pred == 0)).cast("long").alias("fn"))


def evaluate(model: PipelineModel, test_rows: DataFrame) -> DataFrame:
    """Confusion matrix and metrics of the late class."""
    return _metrics(confusion(model, test_rows))


def build_pipeline(train: DataFrame, num_trees: int = 200, max_depth: int = 12, min_rows_per_leaf: int = 5,
                   seed: int = 42) -> Pipeline:
    """One-hot categoricals, population-standardised numerics, weighted random forest."""
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in NUMERIC],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in NUMERIC]).first()
    scaled = []
    for c in NUMERIC:
        mean = float(stats[f"m_{c}"] or 0.0)
        std = float(stats[f"s_{c}"] or 0.0)
        scale = std if std > 0 else 1.0
        scaled.append(f"(CAST({c} AS DOUBLE) - {mean!r}) / {scale!r} AS {c}_scaled")
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, dropLast=True),
        SQLTransformer(statement=f"SELECT *, {', '.join(scaled)} FROM __THIS__"),
        VectorAssembler(inputCols=encoded + [f"{c}_scaled" for c in NUMERIC], outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label", weightCol="class_weight",
                               numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=min_rows_per_leaf,
                               featureSubsetStrategy="sqrt", seed=seed, cacheNodeIds=True, maxMemoryInMB=1024),
    ])


def spread(rows: DataFrame, num_trees: int, most: int = NUMBERS_A_TASK) -> DataFrame:
    """Training rows in parts that the forest turns into about ``most`` numbers each; rows that fit one part stay as they are.

    A row is small on disk but long with a feature for every category, so a few tasks would otherwise hold them all.
    """
    n, *categories = rows.agg(F.count("*"), *[F.approx_count_distinct(c) for c in CATEGORICAL]).first()
    parts = -(-n * (num_trees + sum(categories)) // most)
    return rows if parts < 2 else rows.repartition(max(parts, rows.sparkSession.sparkContext.defaultParallelism), "order_id").sortWithinPartitions("order_id")


def with_class_weights(train: DataFrame) -> DataFrame:
    """Balanced weights n / (2 x class size) as a column."""
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    w = {lab: n / (2.0 * c) for lab, c in counts.items()}
    return train.withColumn("class_weight", F.when(F.col("label") == 1, F.lit(w.get(1, 1.0))).otherwise(
        F.lit(w.get(0, 1.0))))


class TrainedModel:
    """A fitted pipeline with its version, training time and hold-out metrics."""

    def __init__(self, model: PipelineModel, version: str, trained_at: dt.datetime, metrics: dict):
        self.model = model
        self.version = version
        self.trained_at = trained_at
        self.metrics = metrics

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/pipeline")
        meta = {"model_version": self.version, "trained_at": self.trained_at.isoformat(), **self.metrics}
        from pyspark.sql import SparkSession

        session = SparkSession.getActiveSession()
        session.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            f"{path}/meta")

    @classmethod
    def load(cls, path: str) -> "TrainedModel":
        from pyspark.sql import SparkSession

        session = SparkSession.getActiveSession()
        meta = json.loads(session.read.text(f"{path}/meta").first()[0])
        model = PipelineModel.load(f"{path}/pipeline")
        version = meta.pop("model_version")
        trained_at = dt.datetime.fromisoformat(meta.pop("trained_at"))
        return cls(model, version, trained_at, meta)


def train(features: DataFrame, split: DataFrame, version: str, num_trees: int = 200, max_depth: int = 12,
          seed: int = 42) -> tuple[TrainedModel, DataFrame]:
    """Fit on the training split, evaluate on the test split; returns the model and its metrics row."""
    labelled = features.where("trainable").join(split.select("order_id", "split"), "order_id")
    train_rows = with_class_weights(labelled.where(F.col("split") == "train"))
    test_rows = labelled.where(F.col("split") == "test")
    if train_rows.limit(1).count() == 0:
        raise ValueError("no training rows: the risk mart has no labelled orders")
    model = build_pipeline(train_rows, num_trees=num_trees, max_depth=max_depth, seed=seed).fit(spread(train_rows, num_trees))
    counts = labelled.groupBy().agg(F.count_if(F.col("split") == "train").cast("long").alias("n_train"),
                                    F.count_if(F.col("split") == "test").cast("long").alias("n_test"))
    metrics = evaluate(model, test_rows).select("accuracy", "precision", "recall", "f1")
    summary = counts.first().asDict()
    summary.update(metrics.first().asDict())
    trained = TrainedModel(model, version, dt.datetime.now(dt.timezone.utc), summary)
    spark = features.sparkSession
    out = spark.createDataFrame(
        [(version, summary["n_train"], summary["n_test"], summary["accuracy"], summary["precision"],
          summary["recall"], summary["f1"])],
        "model_version string, n_train long, n_test long, accuracy double, precision double, recall double, "
        "f1 double")
    return trained, out


def backtest(mart: DataFrame, num_trees: int = 200, max_depth: int = 12) -> DataFrame:
    """Quality of the model per month when each calendar year is scored by a model of all earlier years.

    Encoding, scaling and class weights come from the earlier years as well. Years
    without earlier labelled orders, or with one class only among them, are left out.
    """
    year = F.year("report_month")
    rows = materialize(late_model_features(mart, "report_month").where("trainable").withColumn("_year", year))
    sizes = {r["_year"]: (r["n"], r["late"]) for r in rows.where("_year IS NOT NULL").groupBy("_year").agg(
        F.count("*").alias("n"), F.sum("label").alias("late")).collect()}
    partitions = int(mart.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = mart.sparkSession.createDataFrame([], "report_month date, n_train long, tp long, fp long, tn long, fn long")
    for tested in sorted(sizes):
        n, late = (sum(s[k] for y, s in sizes.items() if y < tested) for k in (0, 1))
        if 0 < late < n:
            # The forest draws its samples row by row, so a fixed order makes it repeatable.
            known = materialize(with_class_weights(rows.where(F.col("_year") < tested)).repartition(partitions, "order_id").sortWithinPartitions("order_id"))
            model = build_pipeline(known, num_trees, max_depth).fit(spread(known, num_trees))
            counts = confusion(model, rows.where(F.col("_year") == tested), "report_month")
            found = found.unionByName(materialize(counts.withColumn("n_train", F.lit(n).cast("long"))))
    return _metrics(found).select(
        "report_month", "n_train", (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("n_test"), (F.col("tp") + F.col("fn")).alias("n_late"),
        "tp", "fp", "tn", "fn", "precision", "recall")


def score(trained: TrainedModel, features: DataFrame, scored_at: dt.datetime | None = None) -> DataFrame:
    """Probability of late delivery for every feature row, rounded to 6 places, stored at 4."""
    ts = scored_at or dt.datetime.now(dt.timezone.utc)
    p6 = F.bround(_probability_of_late(), 6)
    return trained.model.transform(features).select(
        "order_id", round_to(p6, 5, 4).alias("predicted_risk_score"),
        (p6 >= 0.5).cast("int").alias("predicted_is_late"),
        F.lit(trained.version).alias("model_version"), F.lit(ts).cast("timestamp").alias("prediction_ts"))


def apply_scores(mart: DataFrame, scores: DataFrame) -> DataFrame:
    """Keyed update: the mart with its four prediction columns replaced where scored."""
    s = scores.select("order_id", *[F.col(c).alias(f"_new_{c}") for c in
                                    ("predicted_risk_score", "predicted_is_late", "model_version",
                                     "prediction_ts")])
    j = mart.join(s, "order_id", "left")
    matched = F.col("_new_model_version").isNotNull()
    cols = []
    for c in mart.columns:
        if c in ("predicted_risk_score", "predicted_is_late", "model_version", "prediction_ts"):
            cols.append(F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)
