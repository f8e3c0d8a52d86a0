"""The final sales of a month, foreseen when it closes and late lines are still to come."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Months after an order's own in which its lines tell how late lines arrive.
LOOK_BACK = 12


def month_close_forecast(arrivals: DataFrame) -> DataFrame:
    """(month, known_total, predicted_total, final_total) of each month of order dates.

    At a close, each order date has been watched for a number of days. The share
    of lines that arrive on day t, among those of all dates watched longer than
    t that arrived by then, gives the share still missing after any number of
    days (the chain ladder method). The known total of each order date is
    divided by the share that has arrived. Nothing that arrives after a close
    enters its forecast. Lines are counted per order date and day of arrival
    first, so what follows depends on the length of the calendar only.
    """
    ordered = F.unix_date("order_date")
    # Days are those of UTC, whatever the session's time zone.
    late = F.greatest(F.floor(F.unix_micros("arrived_at") / F.lit(86_400_000_000)) - ordered, F.lit(0))
    counted = arrivals.where(F.col("amount").isNotNull() & ~F.isnan("amount")).groupBy("order_date", late.alias("late")).agg(
        F.count("*").alias("lines"), F.sum("amount").alias("amount")
    )
    own = F.trunc("order_date", "month")
    cells = counted.withColumn("month", F.explode(F.sequence(own, F.add_months(own, LOOK_BACK), F.expr("INTERVAL 1 MONTH"))))
    watched = F.datediff(F.add_months("month", 1), "order_date")
    is_own, known = F.col("month") == own, F.col("late") < watched

    def step(day, came=F.lit(0), change=F.lit(0), total=F.lit(None), final=F.lit(None)):
        return F.struct(
            day.cast("bigint").alias("day"), came.cast("bigint").alias("came"), change.cast("bigint").alias("change"),
            total.cast("double").alias("known"), final.cast("double").alias("final"),
        )

    lines, amount = F.col("lines"), F.col("amount")
    steps = F.array(
        step(F.lit(-1), final=F.when(is_own, amount)),
        F.when(known, step(F.col("late"), came=lines, change=lines)),
        F.when(known, step(watched, change=-lines, total=F.when(is_own, amount))),
    )
    days = cells.select("month", F.inline(F.filter(steps, lambda s: s.isNotNull()))).groupBy("month", "day").agg(
        *[F.sum(c).alias(c) for c in ("came", "change", "known", "final")]
    )
    so_far = Window.partitionBy("month").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onwards = Window.partitionBy("month").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    there = days.withColumn("there", F.sum("change").over(so_far))
    # A day on which all lines so far came says nothing about those before it.
    growth = F.when((F.col("came") > 0) & (F.col("there") > F.col("came")), -F.ln(1 - F.col("came") / F.col("there"))).otherwise(0.0)
    grown = there.withColumn("factor", F.exp(F.sum(growth).over(onwards)))
    return grown.groupBy("month").agg(
        F.coalesce(F.sum("known"), F.lit(0.0)).alias("known_total"),
        F.coalesce(F.sum(F.col("known") * F.col("factor")), F.lit(0.0)).alias("predicted_total"),
        F.sum("final").alias("final_total"),
    ).where("final_total IS NOT NULL")
