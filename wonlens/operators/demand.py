"""Unit demand per category and month, with a forecast made from earlier months only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wonlens.schema import CATEGORY_FILLER

# Months shown before the coming one, and months that a forecast looks back on.
SHOWN = 6
LOOK_BACK = 12


def next_month_demand(sales: DataFrame) -> DataFrame:
    """(category, month, units, predicted) for the latest six months and the coming one, whose units are null.

    The forecast is the category's units a day over the twelve months before,
    or as many as the table has, times the days of the month; without any month
    before it is 0. Sales are summed per category and month first, and the
    forecasts are sums over that small table.
    """
    opened, latest = (F.lit(d).cast("date") for d in sales.agg(F.trunc(F.min("order_date"), "month"), F.trunc(F.max("order_date"), "month")).first())
    monthly = sales.groupBy(F.coalesce("category", F.lit(CATEGORY_FILLER)).alias("category"), F.trunc("order_date", "month").alias("sold")).agg(
        F.sum("quantity").alias("units")
    )
    shown = F.sequence(F.add_months(latest, 1 - SHOWN), F.add_months(latest, 1), F.expr("INTERVAL 1 MONTH"))
    since = F.greatest(opened, F.add_months("month", -LOOK_BACK))
    before = (F.col("sold") >= since) & (F.col("sold") < F.col("month"))
    summed = monthly.withColumn("month", F.explode(shown)).groupBy("category", "month").agg(
        F.coalesce(F.sum(F.when(F.col("sold") == F.col("month"), F.col("units"))), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.when(before, F.col("units"))), F.lit(0)).alias("past"),
    )
    days = F.datediff("month", since)
    forecast = F.greatest(F.lit(0.0), F.col("past") / days * F.dayofmonth(F.last_day("month")))
    return summed.select(
        "category", "month", F.when(F.col("month") <= latest, F.col("units")).alias("units"), F.when(days > 0, forecast).otherwise(0.0).alias("predicted")
    )
