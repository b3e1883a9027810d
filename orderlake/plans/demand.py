"""Monthly demand forecasts per product, with the forecasts that past months would have got."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import materialize


def _candidates() -> dict[str, Column]:
    """Simple forecasts of a product's month from its months before; ``last`` comes first and wins ties."""
    months = Window.partitionBy("product_card_id").orderBy("report_month")

    def mean(n: int) -> Column:
        return F.avg("units").over(months.rowsBetween(-n, -1))

    year = F.array_sort(F.collect_list("units").over(months.rowsBetween(-12, -1)))
    size = F.size(year)
    middle = (F.get(year, F.floor((size - 1) / 2).cast("int")) + F.get(year, F.floor(size / 2).cast("int"))) / 2
    return {"last": F.lag("units").over(months).cast("double"), "quarter": mean(3), "half_year": mean(6), "year": mean(12), "median": middle}


def demand_forecast(mart: DataFrame) -> DataFrame:
    """Units each product is expected to sell in every month after its first, up to the month after the mart's last.

    ``mart`` is the inventory velocity mart. Months without sales count as 0. Several simple
    forecasts compete: each month uses the one whose absolute error, summed over all products and
    earlier months, is smallest so far. So a forecast depends on earlier months only.
    """
    last = mart.agg(F.max("report_month")).first()[0]
    sold = mart.select("product_card_id", "report_month", F.greatest(F.coalesce("units_sold", F.lit(0)), F.lit(0)).cast("long").alias("units"))
    ahead = F.add_months(F.lit(last).cast("date"), 1)
    grid = sold.groupBy("product_card_id").agg(F.min("report_month").alias("first")).select(
        "product_card_id", F.explode(F.sequence("first", ahead, F.expr("INTERVAL 1 MONTH"))).alias("report_month"))
    series = grid.join(sold, ["product_card_id", "report_month"], "left").withColumn("units", F.coalesce("units", F.lit(0)))
    ways = _candidates()
    tried = materialize(series.withColumns(ways).where("last IS NOT NULL").withColumn("past", F.col("report_month") < ahead), "forecasts")

    # One row per month, whatever the number of products.
    errors = tried.groupBy("report_month").agg(*[F.sum(F.abs(F.col(w) - F.col("units"))).alias(w) for w in ways])
    before = Window.orderBy("report_month").rowsBetween(Window.unboundedPreceding, -1)
    so_far = [F.coalesce(F.sum(w).over(before), F.lit(0.0)) for w in ways]
    best = errors.select("report_month", (F.array_position(F.array(*so_far), F.least(*so_far)) - 1).cast("int").alias("best"))
    return tried.join(F.broadcast(best), "report_month").select(
        "product_card_id", "report_month", F.when(F.col("past"), F.col("units")).alias("actual_units"), F.col("last").cast("long").alias("last_units"),
        F.get(F.array(*ways), F.col("best")).alias("forecast_units"))
