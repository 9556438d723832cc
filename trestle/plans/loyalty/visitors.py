"""Different customers of any period, from one stored summary per day.

A day's summary is a sketch of its customers. Sketches of several days merge into
that of all their customers, each counted once, so no question reads purchases again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Sketches have 2 ** PRECISION registers: estimates are off by 0.7% on average.
PRECISION = 14


def daily_visitors(purchases: DataFrame) -> DataFrame:
    """order_date, visitors: a sketch of the customers of each day with purchases, to be stored."""
    dated = purchases.where("order_date IS NOT NULL AND customer_id IS NOT NULL")
    return dated.groupBy("order_date").agg(F.hll_sketch_agg("customer_id", PRECISION).alias("visitors"))


def visitors_between(days: DataFrame, first: dt.date, last: dt.date) -> int:
    """Estimated number of different customers from ``first`` to ``last``, both included."""
    asked = days.where(F.col("order_date").between(F.lit(first), F.lit(last)))
    return asked.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("visitors")), F.lit(0))).head()[0]


def visitors_of_month_spans(days: DataFrame) -> DataFrame:
    """The estimate for every span of whole months between the first and last stored day.

    Columns: period_start, period_end, visitors; 0 for spans without purchases.
    """
    month = F.trunc("order_date", "month")
    months = days.groupBy(month.alias("month")).agg(F.hll_union_agg("visitors").alias("visitors"))
    ends = days.agg(F.min(month).alias("first"), F.max(month).alias("last")).where("first IS NOT NULL")
    calendar = ends.select("first", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    # Each month takes part in the spans that began in it or earlier.
    spans = calendar.join(months, "month", "left").select(
        F.explode(F.expr("sequence(first, month, interval 1 month)")).alias("period_start"), "month", "visitors"
    )
    so_far = Window.partitionBy("period_start").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = F.hll_sketch_estimate(F.hll_union_agg("visitors").over(so_far))
    return spans.select("period_start", F.last_day("month").alias("period_end"), F.coalesce(merged, F.lit(0)).alias("visitors"))
