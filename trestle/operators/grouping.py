"""Grouping operators: profiles, first row per group, tie-keeping top rows.

They are written so that a group holding a large share of all rows never lands
whole in one task: each reduces with partial (map-side) aggregation, or joins on
a key that spreads the hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, col: str, name: str = "Count") -> DataFrame:
    """Each distinct value of ``col`` with the number of its non-NULL occurrences, fewest first.

    NULL forms one group, whose count is therefore 0.
    """
    return df.groupBy(col).agg(F.count(col).alias(name)).orderBy(F.col(name).asc())


def first_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """One row per group: the values of ``order`` and ``carry`` at the smallest ``order``.

    Ties on ``order`` are broken by ``carry`` ascending, so the choice is exact.
    It is a struct minimum, which Spark aggregates partially before the shuffle.
    """
    best = F.min(F.struct(*[F.col(c) for c in (*order, *carry)])).alias("_first")
    return df.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in (*order, *carry)]
    )


def keep_lowest_id(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Rows whose unique ``id_col`` is the smallest of their group; NULL keys group together.

    The ids to drop are found from the key columns alone: those in a repeated
    group that are not its smallest. They are few, so Spark can usually broadcast
    them and the rows that stay are not shuffled.
    """
    ids = df.select(F.struct(*keys).alias("_group"), id_col)
    lowest = (
        ids.groupBy("_group").agg(F.min(id_col).alias("_lowest"), F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    )
    dropped = ids.join(lowest, "_group").where(F.col(id_col) > F.col("_lowest")).select(id_col)
    return df.join(dropped, id_col, "left_anti")


def top_ties(
    df: DataFrame, partition: Sequence[str], order: Column | Sequence[Column]
) -> DataFrame:
    """Rows ranked first within their partition under ``order``, all ties kept.

    ``rank() = 1`` lets Spark insert a group limit before and after the shuffle,
    so each partition only ships its current leaders.
    """
    orders = [order] if isinstance(order, Column) else list(order)
    window = Window.partitionBy(*partition).orderBy(*orders)
    return df.withColumn("_rank", F.rank().over(window)).where(F.col("_rank") == 1).drop("_rank")


def expand_counts(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop the count, restoring repeated rows."""
    repeat = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(count_col).cast("bigint")))
    others = [c for c in df.columns if c != count_col]
    return df.select(*others, repeat.alias("_copy")).drop("_copy")
