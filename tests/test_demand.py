import datetime as dt

import pytest

from orderlake import entrypoints as q
from orderlake.plans.demand import demand_forecast
from orderlake.session import materialize

SCHEMA = "product_card_id long, report_month date, units_sold long"


def month(n):
    return dt.date(2016 + n // 12, n % 12 + 1, 1)


def forecasts(spark, sold):
    table = spark.createDataFrame([(p, month(m), units) for (p, m), units in sold.items()], SCHEMA)
    return {(r.product_card_id, r.report_month): r for r in demand_forecast(table).collect()}


def test_months_run_without_gaps_to_the_coming_one(spark):
    found = forecasts(spark, {(1, 0): 5, (1, 3): 7, (2, 2): None, (2, 3): -4})
    assert {k: (r.actual_units, r.last_units) for k, r in found.items()} == {
        (1, month(1)): (0, 5), (1, month(2)): (0, 0), (1, month(3)): (7, 0), (1, month(4)): (None, 7),
        (2, month(3)): (0, 0), (2, month(4)): (None, 0)}
    assert all(r.forecast_units >= 0 for r in found.values())


def test_forecasts_use_earlier_months_only(spark):
    sold = {(p, m): (p * 37 + m * m * 11) % 23 for p in range(1, 9) for m in range(18)}
    before, after = forecasts(spark, sold), forecasts(spark, {k: v + 500 * (k[1] == 12) for k, v in sold.items()})
    assert all(after[k].forecast_units == r.forecast_units for k, r in before.items() if k[1] <= month(12))
    assert any(after[k].forecast_units != r.forecast_units for k, r in before.items() if k[1] > month(12))


def test_nothing_sold_gives_no_forecast(spark):
    assert demand_forecast(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_the_choice_per_month_is_broadcast(spark, broadcast_sources):
    rows = [(p, month(m), p + m) for p in range(50) for m in range(12)]
    assert broadcast_sources(demand_forecast(materialize(spark.createDataFrame(rows, SCHEMA)))) == ["Aggregate"]


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_better_than_repeating_the_last_month(spark, data_root, size):
    row = q.demand_forecast(spark, f"{data_root}/{size}").selectExpr(
        "sum(abs(forecast_units - actual_units)) AS own", "sum(if(actual_units IS NULL, 0, abs(last_units - actual_units))) AS naive").first()
    assert row.own < row.naive
