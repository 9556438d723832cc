"""How many cases recent days will show once late and corrected reports are in.

Reports of a day keep arriving, so the latest days look quieter than they were. How
much counts grow with each further day of delay is learned from the days that are
old enough to show it (the chain-ladder method), and recent days are scaled by it.
"""

from __future__ import annotations

import datetime as dt
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trestle.plans.timeseries.jobs import location_level

#: A sum this small beside the sizes of what was added is zero but for rounding.
ROUNDING = 1e-12


def report_changes(reports: DataFrame) -> DataFrame:
    """By how much the reports of each delay changed the known cases of each date.

    A report counts in full where it is the first of its location and date, later
    ones by their difference from the one before. NULL and non-finite counts are 0.
    Columns: date, delay (days from the date to the report), change, size (of all
    that was added or taken away).
    """
    delay = F.greatest(F.datediff("reported_at", "date"), F.lit(0))
    cases = F.when(F.abs("new_cases") < float("inf"), F.col("new_cases")).otherwise(0.0)
    # One row for each day on which a location reported about a date.
    last = reports.groupBy("location", "date", delay.alias("delay")).agg(
        F.max(F.struct("reported_at", "report_id", cases.alias("cases"))).alias("last")
    )
    earlier = F.coalesce(F.lag("last.cases").over(Window.partitionBy("location", "date").orderBy("delay")), F.lit(0.0))
    steps = last.select("date", "delay", F.col("last.cases").alias("cases"), earlier.alias("earlier"))
    return steps.groupBy("date", "delay").agg(
        F.sum(F.col("cases") - F.col("earlier")).alias("change"),
        F.sum(F.abs("cases") + F.abs("earlier")).alias("size"),
    )


def case_nowcast(reports: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Cases known of each date, and the number expected once all its reports are in.

    Only reports of single locations up to ``as_of`` count, by default all. The
    expected number is the known one times the growth that dates of each higher
    delay have shown; without a base to grow from it stays.

    Columns: date, reported_cases, expected_cases.
    """
    known = location_level(reports)
    if as_of is not None:
        known = known.where(F.col("reported_at") <= F.lit(as_of.isoformat(" ")).cast("timestamp_ntz"))
    latest = known.agg(F.max(F.to_date("reported_at")).alias("day"))
    changes = report_changes(known)
    # Two sums per calendar day say all that is needed: by date and by delay.
    by_date = changes.groupBy("date").agg(F.sum("change").alias("change"), F.sum("size").alias("size")).collect()
    by_delay = changes.groupBy("delay").agg(F.sum("change").alias("change"), F.sum("size").alias("size")).collect()
    last_day = latest.head()["day"]

    delays = {row["delay"]: (row["change"], row["size"]) for row in by_delay}
    ages: dict[int, tuple[float, float]] = {}
    for row in by_date:
        age = max((last_day - row["date"]).days, 0)
        change, size = ages.get(age, (0.0, 0.0))
        ages[age] = change + row["change"], size + row["size"]
    longest = max(delays, default=0)
    # What dates of age d or more had by delay d - 1: all changes so far, less those of younger dates.
    growth, had, size = [1.0], 0.0, 0.0
    for d in range(1, longest + 1):
        for sign, sums in ((1, delays), (-1, ages)):
            change, moved = sums.get(d - 1, (0.0, 0.0))
            had, size = had + sign * change, size + moved
        base = 0.0 if abs(had) <= ROUNDING * size else had
        growth.append((base + delays.get(d, (0.0, 0.0))[0]) / base if base else 1.0)
    # still_to_come[age] is the product of all growth beyond that age.
    still_to_come = list(accumulate(reversed(growth[1:]), lambda a, b: a * b, initial=1.0))[::-1]
    rows = []
    for row in by_date:
        age = max((last_day - row["date"]).days, 0)
        reported = float(row["change"])
        rows.append((row["date"], reported, reported * (still_to_come[age] if age <= longest else 1.0)))
    return reports.sparkSession.createDataFrame(rows, "date date, reported_cases double, expected_cases double")
