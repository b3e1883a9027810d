import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.operators.selection import bucket, cut_rows, ntile_ends
from orderlake.session import materialize


@pytest.mark.parametrize("values", ["few", "many", "nulls", "large"])
def test_buckets_equal_ntile(spark, values):
    rng = random.Random(6)
    draw = {"few": lambda: Decimal(rng.choice([0, 0, 0, 1, 7])), "many": lambda: Decimal(rng.randrange(10**9)).scaleb(-2),
            "nulls": lambda: rng.choice([None, None, Decimal(3), Decimal(-4)]), "large": lambda: Decimal(rng.randrange(-10**15, 10**15)).scaleb(-2)}[values]
    rows = [(size, i * 7919 - 2**62, draw()) for size in (1, 2, 4, 5, 6, 99, 4000) for i in range(size)]
    df = spark.createDataFrame(rows, "g int, id long, v decimal(17,2)")
    cuts = cut_rows(df, ["g"], "v", "id", ntile_ends(5))
    got = df.join(cuts, "g", "left").withColumn("b", bucket(F.col("v"), F.col("id"), F.coalesce("cuts", F.array())))
    whole = got.withColumn("e", F.ntile(5).over(Window.partitionBy("g").orderBy(F.col("v").asc_nulls_first(), "id")))
    assert whole.count() == len(rows) and whole.where("b <> e").count() == 0


def test_positions_outside_a_group_are_left_out(spark):
    df = spark.createDataFrame([(1, 5), (2, 6)], "id int, v int").withColumn("g", F.lit("x"))
    found = cut_rows(df, ["g"], "v", "id", lambda n: F.array(F.lit(0), n, n + 1)).first()
    assert [(c.value, c.tie) for c in found.cuts] == [(6, 2)]
    assert cut_rows(df.where("false"), ["g"], "v", "id", ntile_ends(5)).count() == 0


def test_rows_are_never_broadcast(spark, broadcast_sources):
    stored = materialize(spark.range(2000).selectExpr("id", "id % 3 AS g", "id * 7 % 11 AS v"))
    long = stored.select("id", "g", F.explode(F.array("v", "id")).alias("v"))
    assert set(broadcast_sources(cut_rows(long, ["g"], "v", "id", ntile_ends(5)))) == {"Aggregate"}
