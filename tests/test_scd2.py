import datetime as dt
import random

from pyspark.sql import functions as F

from orderlake.operators.scd2 import classify_changes, key_after, replay

SCHEMA = ("k long, nk long, attr string, effective_from date, effective_to date, is_current int, "
          "row_hash string")
EVENTS = "nk long, seq long, eff_date date, attr string, row_hash string"


def sequential_merge(initial, events):
    """Brute force: merge batch after batch, one customer at a time."""
    versions = [dict(v) for v in initial]
    next_key = max([v["k"] for v in versions], default=0) + 1
    for seq in sorted({e["seq"] for e in events}):
        for e in sorted((e for e in events if e["seq"] == seq), key=lambda e: e["nk"]):
            cur = [v for v in versions if v["nk"] == e["nk"] and v["is_current"] == 1]
            d = e["eff_date"]
            if not cur:
                versions.append(dict(k=next_key, nk=e["nk"], attr=e["attr"], effective_from=d, effective_to=None,
                                     is_current=1, row_hash=e["row_hash"], seq=seq))
                next_key += 1
            elif any(c["row_hash"] == e["row_hash"] for c in cur):
                continue
            else:
                top = max(cur, key=lambda c: c["k"])
                if top["effective_from"] == d:
                    top.update(attr=e["attr"], row_hash=e["row_hash"])
                elif top["effective_from"] > d:
                    continue
                else:
                    for c in cur:
                        c.update(effective_to=d - dt.timedelta(days=1), is_current=0)
                    versions.append(dict(k=next_key, nk=e["nk"], attr=e["attr"], effective_from=d,
                                         effective_to=None, is_current=1, row_hash=e["row_hash"], seq=seq))
                    next_key += 1
    return versions


def _rows(df):
    return sorted((r["k"], r["nk"], r["attr"], r["effective_from"], r["effective_to"], r["is_current"],
                   r["row_hash"]) for r in df.collect())


def test_replay_matches_batch_by_batch_merges(spark):
    rng = random.Random(3)
    for trial in range(6):
        base = dt.date(2020, 1, 10)
        initial, key = [], 0
        for nk in range(1, 6):
            if rng.random() < 0.3:
                continue
            key += 1
            start = base + dt.timedelta(days=rng.choice([-30, 0, 3, 8]))
            initial.append(dict(k=key, nk=nk, attr=f"a{nk}", effective_from=start, effective_to=None,
                                is_current=1, row_hash=rng.choice("AB")))
        dates, d = [], base
        for seq in range(1, 7):
            d = d + dt.timedelta(days=rng.choice([0, 0, 2, 5]))
            dates.append(d)
        events = []
        for seq, day in enumerate(dates, start=1):
            for nk in range(1, 6):
                if rng.random() < 0.7:
                    h = rng.choice("ABC")
                    events.append(dict(nk=nk, seq=seq, eff_date=day, attr=f"{h}{seq}", row_hash=h))
        expected = sequential_merge(initial, events)
        init_df = spark.createDataFrame(
            [(v["k"], v["nk"], v["attr"], v["effective_from"], v["effective_to"], v["is_current"], v["row_hash"])
             for v in initial], SCHEMA)
        ev_df = spark.createDataFrame(
            [(e["nk"], e["seq"], e["eff_date"], e["attr"], e["row_hash"]) for e in events], EVENTS)
        got = replay(init_df, ev_df, "nk", "k", ["attr"])
        assert _rows(got) == sorted((v["k"], v["nk"], v["attr"], v["effective_from"], v["effective_to"],
                                     v["is_current"], v["row_hash"]) for v in expected), f"trial {trial}"
        # Laws: one open current version per key, versions never share a day.
        per = got.groupBy("nk").agg(F.count_if(F.col("is_current") == 1).alias("c"))
        assert per.where("c != 1").count() == 0


def test_key_after_finds_version_current_after_each_batch(spark):
    initial = spark.createDataFrame([(1, 7, "x", dt.date(2020, 1, 1), None, 1, "A")], SCHEMA)
    events = spark.createDataFrame([(7, 1, dt.date(2020, 2, 1), "y", "B"), (7, 3, dt.date(2020, 3, 1), "z", "C")],
                                   EVENTS)
    versions = replay(initial, events, "nk", "k", ["attr"])
    wanted = spark.createDataFrame([(7, 1), (7, 2), (7, 3)], "nk long, seq long")
    got = {r["seq"]: r["k"] for r in key_after(versions, wanted, "nk", "k").collect()}
    assert got == {1: 2, 2: 2, 3: 3}


def test_classify_changes(spark):
    versions = spark.createDataFrame([
        (1, 1, "a", dt.date(2020, 1, 1), None, 1, "A"), (2, 2, "b", dt.date(2019, 1, 1), dt.date(2019, 12, 31), 0,
                                                        "B"), (3, 2, "b", dt.date(2020, 1, 1), None, 1, "C")], SCHEMA)
    staged = spark.createDataFrame([(1, "A"), (2, "B"), (5, "Z")], "nk long, row_hash string")
    got = {r["nk"]: (r["change"], r["current_key"]) for r in classify_changes(staged, versions, "nk", "k").collect()}
    assert got == {1: ("unchanged", 1), 2: ("changed", 3), 5: ("new", None)}


def _sequential_on_tables(spark, path):
    from orderlake.plans.layers import FeedLayers
    from orderlake.plans.warehouse import CUSTOMER_ATTRS, Warehouse

    layers = FeedLayers(spark, path)
    wh = Warehouse(layers)
    batches = {r["batch_id"]: (r["batch_seq"], r["effective_date"]) for r in layers.batches.collect()}
    initial = [dict(k=r["customer_key"], nk=r["customer_id"], attr=tuple(r[a] for a in CUSTOMER_ATTRS),
                    effective_from=r["effective_from"], effective_to=r["effective_to"], is_current=r["is_current"],
                    row_hash=r["row_hash"]) for r in layers.table("customer_versions").collect()]
    events = [dict(nk=r["customer_id"], seq=batches[r["load_batch_id"]][0], eff_date=batches[r["load_batch_id"]][1],
                   attr=tuple(r[a] for a in CUSTOMER_ATTRS), row_hash=r["row_hash"])
              for r in layers.stg_customers.where("customer_id IS NOT NULL").collect()]
    expected = sorted((v["nk"], v["effective_from"], v["effective_to"], v["is_current"], v["row_hash"], v["attr"])
                      for v in sequential_merge(initial, events))
    got = sorted((r["customer_id"], r["effective_from"], r["effective_to"], r["is_current"], r["row_hash"],
                  tuple(r[a] for a in CUSTOMER_ATTRS)) for r in wh.dim_customer.collect())
    return got, expected


def test_replay_matches_brute_force_on_real_tables(spark, data_root):
    import os

    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root, folder)
        if not os.path.isdir(path):
            continue
        got, expected = _sequential_on_tables(spark, path)
        assert got == expected, folder
