"""Exact thresholds of global ranks without sorting a table in one task.

A value's rank among all rows is the number of rows with a smaller value. Rows are
first counted per distinct value. The counts are sorted in ranges, and a running sum
over the ranges' totals, a few rows, tells how many rows lie before each range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trestle.sources import new_target, write_new_table


def share_thresholds(df: DataFrame, cols: Sequence[str], shares: int) -> dict[str, list[int]]:
    """For each bigint column: the smallest values below which 1/shares, 2/shares, ... of all rows lie.

    The n-th threshold is the smallest value v for which at least n/shares of the
    rows have a value strictly below v. Columns with many equal values have fewer
    thresholds, since equal values are never parted. Values must not be NULL.
    """
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("value")) for name in cols]))
    counts = df.select(each.alias("one")).groupBy("one.name", "one.value").agg(F.count(F.lit(1)).alias("rows"))
    ranged = write_new_table(
        counts.repartitionByRange("name", "value").withColumn("range", F.spark_partition_id()),
        new_target(df.sparkSession, "value-counts"),
    )
    totals = ranged.groupBy("name", "range").agg(F.sum("rows").alias("total"))
    earlier = Window.partitionBy("name").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("name")
    offsets = totals.select(
        "name", "range", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("offset"), F.sum("total").over(whole).alias("all")
    )
    smaller = Window.partitionBy("name", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranged.withColumn("before", F.coalesce(F.sum("rows").over(smaller), F.lit(0))).join(offsets, ["name", "range"])
    # Which n/shares of the rows lie below a value, n = 0 .. shares - 1.
    reached = ranked.select("name", "value", F.expr(f"{shares} * (offset + before) div all").alias("share"))
    found: dict[str, list[int]] = {name: [] for name in cols}
    firsts = {(row["name"], row["share"]): row["value"] for row in reached.groupBy("name", "share").agg(F.min("value").alias("value")).collect()}
    for name in cols:
        for share in range(1, shares):
            values = [value for (own, other), value in firsts.items() if own == name and other >= share]
            if values:
                found[name].append(min(values))
    return found
