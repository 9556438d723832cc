"""Joining rows with facts about their groups when some groups hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this part of all rows is large, so there are fewer large groups than this.
LARGE_PART = 1000


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows``, each with the row of ``groups`` that has its ``keys``, or NULLs if none has.

    ``groups`` has one row per key, with the number of its ``rows`` in the column
    ``size``. The few large groups are sent to the rows where they lie, so that the
    rows of one group never gather in one task. Both tables are read twice and
    should be stored ones.
    """
    least = rows.count() / LARGE_PART
    large = F.broadcast(groups.where(F.col(size) > least))
    others = rows.join(large.select(*keys), keys, "left_anti").join(groups.where(F.col(size) <= least), keys, "left")
    return rows.join(large, keys).unionByName(others)
