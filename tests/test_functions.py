import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlake.functions.hashing import row_hash
from orderlake.functions.parse import to_business_time, to_decimal, to_int, to_long
from orderlake.functions.text import folded


def test_integer_typing(spark):
    df = spark.createDataFrame([(" 3.0",), ("3.5",), ("NaN",), ("junk",), (None,), ("-7",), ("12",)], "s string")
    got = [r[0] for r in df.select(to_long(F.col("s"))).collect()]
    assert got == [3, None, None, None, None, -7, 12]
    got_int = [r[0] for r in df.select(to_int(F.col("s"))).collect()]
    assert got_int == [3, None, None, None, None, -7, 12]


def test_decimal_typing_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("-2.675",), ("2.675",), ("Infinity",), ("1e2",), ("",)], "s string")
    got = [r[0] for r in df.select(to_decimal(F.col("s"), 12, 2)).collect()]
    assert got == [Decimal("-2.68"), Decimal("2.68"), None, Decimal("100.00"), None]


def test_business_time_parsing(spark):
    rows = [("1/5/2016 7:05",), ("12/31/2017 23:59",), ("2/30/2016 10:00",), ("N/A",), ("2016-01-05 10:00",),
            ("",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(to_business_time(F.col("s"))).collect()]
    assert got == [dt.datetime(2016, 1, 5, 7, 5), dt.datetime(2017, 12, 31, 23, 59), None, None, None, None]


def test_row_hash_laws(spark):
    df = spark.createDataFrame([
        ("Consumer", "São Paulo"), (" consumer ", "SÃO PAULO\t"), ("Consumer", "Sao Paulo"),
        ("Consumer", None), ("Consumer", ""), ("São Paulo", "Consumer")], "a string, b string")
    h = [r[0] for r in df.select(row_hash(F.col("a"), F.col("b"))).collect()]
    assert h[0] == h[1]          # case and outer white space ignored
    assert h[0] != h[2]          # accents kept
    assert h[3] != h[4]          # NULL differs from empty text
    assert h[0] != h[5]          # field order matters
    import hashlib
    assert h[0] == hashlib.md5("consumer|são paulo".encode()).hexdigest()
    assert h[3] == hashlib.md5("consumer|NULL".encode()).hexdigest()


def test_folding_ignores_case_accents_trailing_space(spark):
    df = spark.createDataFrame([("São Paulo ",), ("sao paulo",), (" sao paulo",)], "c string")
    groups = df.groupBy(folded("c").alias("k")).count().collect()
    assert sorted(r["count"] for r in groups) == [1, 2]


def test_effective_date_is_the_utc_date_in_any_session_zone(spark):
    from orderlake.sources.ledger import utc_date

    df = spark.createDataFrame([(dt.datetime(2016, 6, 16, 6, 26, 47),), (dt.datetime(2016, 6, 16, 23, 59, 59),)],
                               "ts timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [r[0] for r in df.select(utc_date(F.col("ts"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [dt.date(2016, 6, 16), dt.date(2016, 6, 16)]


def test_feed_times_do_not_depend_on_the_session_zone(spark):
    from orderlake.functions.parse import to_business_time

    # New York skipped 2:30 on this day.
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("3/13/2016 2:30",), ("13/3/2016 2:30",)], "t string")
        got = [r[0] for r in df.select(to_business_time(F.col("t")).cast("string")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == ["2016-03-13 02:30:00", None]
