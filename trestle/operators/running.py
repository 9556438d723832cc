"""Running totals over the pairs of an equi-join, without a window over the pairs.

Pairing two daily tables on (key, day) can multiply rows, and a window over the
pairs would put all of a key's pairs into one task. The running total only
depends on per-day sums, so both sides are first reduced to one row per
(key, day) with partial aggregation, the window runs over those few rows, and
the totals are joined back to the pairs on (key, day).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_pair_totals(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order: str,
    value: Column,
    name: str,
    left_aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per (keys, order) with pairs: the running sum of ``value`` over all pairs up to it.

    ``value`` is an expression over ``right``. Every ``left`` row is paired with
    every ``right`` row of the same keys and order value, so a day contributes
    ``(left rows) * sum(value)``. The sum is NULL until the first non-NULL value
    and carries over NULL days, as ``SUM() OVER (... RANGE UNBOUNDED PRECEDING)``
    does. ``left_aggregates`` adds per-day aggregates of ``left`` to the result.
    """
    extra = dict(left_aggregates or {})
    left_days = left.groupBy(*keys, order).agg(
        F.count(F.lit(1)).alias("_left_rows"), *[agg.alias(n) for n, agg in extra.items()]
    )
    right_days = right.groupBy(*keys, order).agg(F.sum(value).alias("_right_sum"))
    days = left_days.join(right_days, [*keys, order])
    upto = Window.partitionBy(*keys).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    total = F.sum(F.col("_right_sum") * F.col("_left_rows")).over(upto)
    return days.select(*keys, order, *extra.keys(), total.alias(name))
