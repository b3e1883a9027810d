import datetime as dt
from decimal import Decimal

from orderlake.plans import reports

M1, M2 = dt.date(2017, 1, 1), dt.date(2017, 2, 1)


def test_histogram_bins_are_left_closed_with_one_in_the_last_bin(spark):
    rows = [(1, Decimal("0.0000"), 0), (2, Decimal("0.0999"), 0), (3, Decimal("0.1000"), 0),
            (4, Decimal("0.9999"), 1), (5, Decimal("1.0000"), 1), (6, None, None)]
    scored = spark.createDataFrame(rows, "order_id long, predicted_risk_score decimal(5,4), predicted_is_late int")
    got = {r["bin"]: (r["orders"], r["predicted_late"], r["lower"], r["upper"])
           for r in reports.risk_score_histogram(scored, 10).collect()}
    assert len(got) == 10
    assert got[1] == (2, 0, 0.0, 0.1) and got[2] == (1, 0, 0.1, 0.2) and got[10] == (2, 2, 0.9, 1.0)
    assert sum(v[0] for v in got.values()) == 5


def test_at_risk_filters_and_supplier_drill_through(spark):
    live = spark.createDataFrame(
        [(1, M1, "Standard Class", "Consumer", 5, None, "High", "d", 2),
         (2, M1, "Second Class", "Corporate", 1, None, "Medium", "d", 0),
         (3, M2, "Standard Class", "Consumer", 4, None, "High", "d", 1)],
        "order_id long, report_month date, shipping_mode string, customer_segment string, "
        "order_item_quantity long, predicted_risk_score decimal(5,4), risk_band string, risk_driver string, "
        "days_overdue int")
    mart = spark.createDataFrame([(1, "East"), (2, "East"), (3, "West")], "order_id long, order_region string")
    items = spark.createDataFrame([(10, 1, 7), (11, 3, 8), (12, 3, 7)], "order_item_id long, order_id long, "
                                                                        "supplier_id long")
    def ids(df):
        return sorted(r["order_id"] for r in df.collect())
    assert ids(reports.at_risk_orders(live, mart, items)) == [1, 3]
    assert ids(reports.at_risk_orders(live, mart, items, month=M2)) == [3]
    assert ids(reports.at_risk_orders(live, mart, items, order_region="East")) == [1]
    assert ids(reports.at_risk_orders(live, mart, items, supplier_id=8)) == [3]
    assert ids(reports.at_risk_orders(live, mart, items, supplier_id=7, shipping_mode="Standard Class")) == [1, 3]


def test_dashboard_measures_use_zero_on_empty_denominators(spark):
    card = spark.createDataFrame([(M1, 3, 4, Decimal("0.50")), (M1, 0, 0, None)],
                                 "report_month date, on_time_deliveries long, total_orders long, "
                                 "composite_score decimal(5,2)")
    routes = spark.createDataFrame([(M2, 0, 0)], "report_month date, late_orders long, total_orders long")
    live = spark.createDataFrame([(M2, "High"), (M2, "Low")], "report_month date, risk_band string")
    got = {r["report_month"]: r for r in reports.dashboard_measures(card, routes, live).collect()}
    assert got[M1]["weighted_on_time_rate"] == 0.75 and got[M1]["weighted_late_rate"] == 0.0
    assert got[M1]["high_risk_orders"] == 0 and got[M1]["avg_composite_score"] == 0.5
    assert got[M2]["weighted_on_time_rate"] == 0.0 and got[M2]["high_risk_orders"] == 1
    assert got[M2]["avg_composite_score"] is None


def test_tier_distribution_orders_tiers_and_keeps_null(spark):
    card = spark.createDataFrame([(M1, 1, "gold", Decimal("0.70")), (M1, 2, "platinum", Decimal("0.90")),
                                  (M1, 3, None, None), (M1, 4, "odd", Decimal("0.10"))],
                                 "report_month date, supplier_id long, performance_tier string, "
                                 "composite_score decimal(5,2)")
    got = {r["performance_tier"]: (r["suppliers"], r["tier_order"]) for r in
           reports.tier_distribution(card).collect()}
    assert got == {"gold": (1, 2), "platinum": (1, 1), None: (1, 5), "odd": (1, 5)}


def test_riskiest_routes_breaks_ties_and_keeps_k(spark):
    rows = [(M1, "A › X", "C1", "S", "c1", 10, 5, Decimal("0.5000"), Decimal("1.00")),
            (M1, "A › X", "C2", "S", "c2", 20, 10, Decimal("0.5000"), Decimal("1.00")),
            (M1, "B › Y", "C3", None, "c3", 5, 4, Decimal("0.8000"), Decimal("2.00")),
            (M1, "B › Y", "C4", "S", "c4", 5, 0, None, None)]
    routes = spark.createDataFrame(rows, "report_month date, route_key string, order_country string, "
                                         "order_state string, order_city string, total_orders long, "
                                         "late_orders long, late_delivery_rate decimal(8,4), "
                                         "avg_delivery_delay_days decimal(8,2)")
    got = [(r["position"], r["order_country"]) for r in reports.riskiest_routes(routes, 3).orderBy("position")
           .collect()]
    assert got == [(1, "C3"), (2, "C2"), (3, "C1")]


def test_risk_breakdown_shares(spark):
    live = spark.createDataFrame([(M1, "High", "a"), (M1, "High", "a"), (M1, "Low", "b"), (M1, "Low", "c")],
                                 "report_month date, risk_band string, risk_driver string")
    rows = reports.risk_breakdown(live).collect()
    assert abs(sum(r["share"] for r in rows) - 1.0) < 1e-12
    assert all(r["high_share_of_month"] == 0.5 for r in rows)
    assert {(r["risk_band"], r["risk_driver"]): r["orders"] for r in rows} == {("High", "a"): 2, ("Low", "b"): 1,
                                                                               ("Low", "c"): 1}


def test_customer_churn_months_matches_brute_force(spark):
    import random

    rng = random.Random(5)
    rows, key = [], 0
    for cust in range(1, 30):
        for m in range(1, 13):
            if rng.random() < 0.4:
                key += 1
                rows.append((key, cust, 20170000 + m * 100 + 1))
    orders = spark.createDataFrame(rows, "order_id long, customer_id long, order_date_key int")
    dims = spark.createDataFrame([(c, c, "Consumer" if c % 2 else "Corporate", 1) for c in range(1, 30)],
                                 "customer_key long, customer_id long, customer_segment string, is_current int")
    got = {(r["report_month"].month, r["customer_segment"]): (r["active_customers"], r["churned_customers"])
           for r in reports.customer_churn_months(orders, dims).collect()}
    active = {(c, k // 100 % 100) for _, c, k in rows}
    last = max(m for _, m in active)
    expected = {}
    for c, m in active:
        seg = "Consumer" if c % 2 else "Corporate"
        a, ch = expected.get((m, seg), (0, 0))
        expected[(m, seg)] = (a + 1, ch + (0 if (c, m + 1) in active else 1))
    expected = {k: (a, None if k[0] == last else ch) for k, (a, ch) in expected.items()}
    assert got == expected
