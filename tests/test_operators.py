import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.operators.dedup import earliest_first, keep_one, latest_first
from orderlake.operators.ranking import new_keys, quintiles, row_positions


def _ts(day):
    return dt.datetime(2024, 1, day)


def test_keep_first_and_last(spark):
    rows = [(11, 7, "OPEN", _ts(4)), (12, 7, "PAID", _ts(9)), (13, 7, "PAID", _ts(9)), (14, 8, "OPEN", _ts(2)),
            (15, 8, "SHIPPED", _ts(1)), (16, None, "OPEN", None), (17, None, "PAID", _ts(3)), (18, 9, None, _ts(5))]
    df = spark.createDataFrame(rows, "id long, order_id long, order_status string, ingestion_ts timestamp")
    last = {r["order_id"]: r["id"] for r in keep_one(df, ["order_id"], latest_first("ingestion_ts", "id")).collect()}
    first = {r["order_id"]: r["id"] for r in
             keep_one(df, ["order_id"], earliest_first("ingestion_ts", "id")).collect()}
    # NULL keys form one group; a NULL time counts as the latest.
    assert last == {7: 13, 8: 14, None: 16, 9: 18}
    assert first == {7: 11, 8: 15, None: 17, 9: 18}


def test_row_positions_match_a_window(spark):
    random.seed(7)
    rows = [(random.randint(1, 4), random.randint(0, 20), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g int, v int, id int")
    got = row_positions(df, ["g"], [F.col("v"), F.col("id")], size_out="n")
    w = Window.partitionBy("g").orderBy("v", "id")
    expected = df.withColumn("exp", F.row_number().over(w)).withColumn("exp_n", F.count("*").over(
        Window.partitionBy("g")))
    joined = got.join(expected, ["g", "v", "id"])
    assert joined.where("position != exp OR n != exp_n").count() == 0
    assert joined.count() == 500


def test_quintiles_match_ntile(spark):
    for n in (1, 3, 5, 7, 23):
        df = spark.createDataFrame([(1, i, i) for i in range(n)], "m int, v int, id int")
        got = quintiles(df, ["m"], [F.col("v"), F.col("id")], "q")
        exp = df.withColumn("e", F.ntile(5).over(Window.partitionBy("m").orderBy("v", "id")))
        assert got.join(exp, ["m", "v", "id"]).where("q != e").count() == 0


def test_new_keys_are_distinct_and_follow_order(spark):
    df = spark.createDataFrame([(c,) for c in "dcbae"], "name string")
    got = {r["name"]: r["k"] for r in new_keys(df, [F.col("name")], 10, "k").collect()}
    assert got == {"a": 11, "b": 12, "c": 13, "d": 14, "e": 15}
