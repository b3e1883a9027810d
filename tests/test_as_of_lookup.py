import datetime as dt
import random

from orderlake.plans.dimension_checks import as_of_customer_lookup

START = dt.date(2016, 1, 1)


def day(n):
    return START + dt.timedelta(days=n)


def test_lookup_equals_brute_force_with_gaps_and_overlaps(spark):
    rng = random.Random(8)
    versions, key = [], 0
    for customer in range(60):
        at = rng.randrange(30)
        for _ in range(rng.randrange(6)):
            length = rng.choice([None, -1, 0, 5, 40])
            key += 1
            versions.append((key, customer, day(at), None if length is None else day(at + length), f"s{key}", f"c{key}"))
            at += rng.choice([0, 1, 6, 30])
    orders = [(i, rng.choice([None, *range(62)]), None if rng.random() < 0.05 else dt.datetime.combine(day(rng.randrange(120)), dt.time(23, 59)), 1)
              for i in range(2000)]
    # The first batch of an order counts.
    orders += [(i, customer, dt.datetime(2019, 1, 1), 2) for i, customer, date, _ in orders[:100] if customer is not None and date is not None]
    found = as_of_customer_lookup(
        spark.createDataFrame(orders, "order_id long, order_customer_id long, order_date timestamp_ntz, batch_seq int"),
        spark.createDataFrame(versions, "customer_key long, customer_id long, effective_from date, effective_to date, customer_segment string, customer_city string"))
    expected = {}
    for order, customer, date, seq in orders:
        if seq == 1 and customer is not None and date is not None:
            valid = [v for v in versions if v[1] == customer and v[2] <= date.date() <= (v[3] or dt.date.max)]
            best = max(valid, key=lambda v: (v[2], v[0]), default=(None,) * 6)
            expected[order] = (customer, date, best[2], best[4], best[5])
    rows = found.collect()
    assert len(rows) == len(expected) and {r[0]: tuple(r)[1:] for r in rows} == expected
    assert sum(r[3] is not None for r in rows) > 300
