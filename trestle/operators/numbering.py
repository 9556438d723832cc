"""Exact row numbers within groups that stay fast when one group is huge.

A plain ``row_number()`` window puts each group into one task. Here the rows of
a group are also cut into ranges of a unique integer id; a range of ``width``
consecutive ids can hold at most ``width`` rows (twice that for the range around
zero), so no task ever sorts more than that, whatever the group sizes. Each row's
number is its number within its range plus the row count of the group's earlier
ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGE_WIDTH = 1 << 20


def row_number_within(
    df: DataFrame,
    keys: Sequence[str],
    id_col: str,
    name: str = "row_num",
    width: int = DEFAULT_RANGE_WIDTH,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row in its group by ascending ``id_col``.

    ``id_col`` must be a unique integer column. NULL keys form one group, as in
    ``PARTITION BY``. The result equals ``row_number()`` over
    ``partitionBy(keys).orderBy(id_col)`` and is a bigint.
    """
    group = "_group_key"
    block = "_id_range"
    tagged = df.withColumns(
        {
            group: F.struct(*[F.col(k) for k in keys]),
            block: F.expr(f"`{id_col}` div {int(width)}"),
        }
    )
    # One window pass numbers the rows of each (group, id range) and counts
    # them; the input is shuffled once, and the range counts are read off the
    # first row of each range instead of from a second pass over the input.
    within = Window.partitionBy(group, block).orderBy(id_col)
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    numbered = tagged.withColumns(
        {"_local": F.row_number().over(within), "_rows": F.count(F.lit(1)).over(whole)}
    )
    sizes = numbered.where(F.col("_local") == 1).select(group, block, "_rows")
    before = Window.partitionBy(group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        group, block, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    result = numbered.join(offsets, [group, block]).withColumn(
        name, (F.col("_offset") + F.col("_local")).cast("bigint")
    )
    return result.select(*df.columns, name)
