"""Cutting each location's epidemic into phases of steady growth or decline.

Within a phase the logarithm of daily cases follows a straight line. The best cuts
are found exactly by dynamic programming over the days; days that can no longer
begin the best last phase are dropped on the way, so long series stay fast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.plans.timeseries.jobs import latest_reports, location_level

#: Fewest days in a phase, and what each further phase must save in squared deviations.
LEAST_DAYS, PHASE_COST = 14, 5.0


class _Lines:
    """Straight lines fitted to any stretch of a series, from sums up to each day."""

    def __init__(self, days: np.ndarray, values: np.ndarray):
        x, y = days - days.mean(), values - values.mean()
        terms = np.stack([np.ones(len(x)), x, y, x * x, x * y, y * y])
        self.sums = np.concatenate([np.zeros((6, 1)), np.cumsum(terms, axis=1)], axis=1)

    def spread(self, start, end):
        """Squares of the days, products with the values, and squares of the values, about their means."""
        n, x, y, xx, xy, yy = self.sums[:, end, None] - self.sums[:, np.atleast_1d(start)]
        return xx - x * x / n, xy - x * y / n, yy - y * y / n

    def misfit(self, start, end):
        """Squared deviations from the best line through days ``start`` to before ``end``."""
        days, products, values = self.spread(start, end)
        return np.maximum(values - np.divide(products**2, days, out=np.zeros_like(days), where=days > 0), 0)


def best_cuts(days: np.ndarray, values: np.ndarray, least_days: int, phase_cost: float) -> list[int]:
    """Where each phase begins, so that misfit plus ``phase_cost`` per phase is smallest."""
    lines, n = _Lines(days, values), len(days)
    best, before = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    best[0] = -phase_cost
    # A start leaves once a later one is surely as good for every phase that may begin there.
    leaves = np.full(n + 1, n + 1)
    starts = np.zeros(0, np.int64)
    for end in range(least_days, n + 1):
        newest = end - least_days
        if np.isfinite(best[newest]):
            starts = np.append(starts, newest)
        total = best[starts] + lines.misfit(starts, end)
        chosen = total.argmin()
        best[end], before[end] = total[chosen] + phase_cost, starts[chosen]
        beaten = starts[total >= best[end]]
        leaves[beaten] = np.minimum(leaves[beaten], end + least_days)
        starts = starts[leaves[starts] > end + 1]
    cuts = [int(before[n])]
    while cuts[-1] > 0:
        cuts.append(int(before[cuts[-1]]))
    return cuts[::-1]


def outbreak_phases(reports: DataFrame, least_days: int = LEAST_DAYS, phase_cost: float = PHASE_COST) -> DataFrame:
    """The phases of each location's epidemic, with the growth of each.

    A day counts as last reported, if its new cases are a finite number of 0 or more.
    Locations with fewer than ``least_days`` such days have one phase.

    Columns: location, phase_start, phase_end, reported_days, growth (slope of
    ln(1 + new cases) per day; NULL for a single day).
    """
    cases = F.col("new_cases")
    # Deaths are no part of the result, so they need not be shuffled with the reports.
    reports = reports.drop("total_deaths", "new_deaths")
    # At most one row per calendar day in each group.
    counted = location_level(latest_reports(reports)).where((cases >= 0) & (cases < float("inf")))

    def cut(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        dates = series.column("date")
        days = dates.cast(pa.int32()).to_numpy().astype(float)
        values = np.log1p(series.column("new_cases").to_numpy())
        starts = best_cuts(days, values, least_days, phase_cost)
        ends = [*starts[1:], len(days)]
        lines, growth = _Lines(days, values), []
        for start, end in zip(starts, ends):
            length, products, _ = lines.spread(start, end)
            growth.append(float(products[0] / length[0]) if end - start > 1 else None)
        return pa.table(
            {
                "location": series.column("location").take(starts),
                "phase_start": dates.take(starts),
                "phase_end": dates.take([end - 1 for end in ends]),
                "reported_days": pa.array([end - start for start, end in zip(starts, ends)], pa.int64()),
                "growth": pa.array(growth, pa.float64()),
            }
        )

    return counted.select("location", "date", "new_cases").groupBy("location").applyInArrow(
        cut, "location string, phase_start date, phase_end date, reported_days bigint, growth double"
    )
