"""Monthly sales: totals, calendar days, daily averages and their variation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def month_of(column: str = "order_date"):
    return F.trunc(F.col(column), "month")


def monthly_sales(cleaned: DataFrame, by: Sequence[str] = (), observed_days: bool = False) -> DataFrame:
    """Per month (and optional keys): total, days and daily average.

    ``days`` is the month's calendar length by default, so a short month is not
    mistaken for a weak one; ``observed_days`` counts the days that have sales.
    """
    with_month = cleaned.select(*by, month_of().alias("month"), "order_date", "amount")
    aggs = [F.sum("amount").alias("total")]
    if observed_days:
        aggs.append(F.count_distinct("order_date").cast("int").alias("days"))
    else:
        aggs.append(F.dayofmonth(F.last_day(F.min("order_date"))).cast("int").alias("days"))
    out = with_month.groupBy(*by, "month").agg(*aggs)
    return out.select(*by, "month", "total", "days", (F.col("total") / F.col("days")).alias("daily_avg"))


def monthly_variation(monthly: DataFrame) -> DataFrame:
    """Coefficient of variation of monthly totals and of daily averages."""

    def cv(c: str):
        sd, mean = F.stddev_samp(c), F.avg(c)
        return F.when((F.count(c) >= 2) & (mean != 0), sd / mean)

    return monthly.agg(
        F.count(F.lit(1)).alias("months"), cv("total").alias("cv_total"), cv("daily_avg").alias("cv_daily")
    )


def lowest_months(monthly: DataFrame, by: str = "total", n: int = 3) -> DataFrame:
    """The n months with the lowest ``by`` value, ties to the earlier month."""
    low = monthly.orderBy(F.col(by).asc(), F.col("month").asc()).limit(n)
    order = Window.orderBy(F.col(by).asc(), F.col("month").asc())
    return low.select(
        F.row_number().over(order).cast("int").alias("rank"), "month", "total", "days", "daily_avg"
    )


def monthly_trend_index(monthly: DataFrame) -> DataFrame:
    """Total and daily average each divided by its mean over the months.

    The two means are one small aggregate, read once and applied as literals.
    """
    means = monthly.agg(F.avg("total").alias("mt"), F.avg("daily_avg").alias("md")).first()
    mt, md = means["mt"], means["md"]

    def index(c: str, mean):
        if mean is None or mean == 0:
            return F.lit(None).cast("double")
        return F.col(c) / F.lit(float(mean))

    return monthly.select(
        "month", "total", "daily_avg", index("total", mt).alias("total_index"), index("daily_avg", md).alias("daily_index")
    )
