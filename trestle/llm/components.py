"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.sources import new_target, write_new_table


def _checksum(links: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).head())


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link, named by its smallest node.

    ``links`` has two integer columns ``u`` and ``v``; direction and repeats do
    not matter. Two steps alternate until nothing changes: every node points its
    larger neighbours, then its smaller ones, at the smallest node it knows. Each
    component so becomes a star around its smallest node, in a number of rounds
    that grows with the logarithm of its size. Neighbours are never listed in one
    row, only their minimum is taken.

    Columns: node, component.
    """
    spark = links.sparkSession
    ordered = links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    star = write_new_table(ordered.distinct(), new_target(spark, "links"))
    before = _checksum(star)
    while True:
        both = star.unionByName(star.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
        large = (
            both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        )
        large = write_new_table(large, new_target(spark, "links"))
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = (
            large.join(lowest, "u")
            .select(F.explode(F.array(F.struct("u", "low"), F.struct(F.col("v").alias("u"), "low"))).alias("link"))
            .select("link.u", F.col("link.low").alias("v"))
            .where("u <> v")
            .distinct()
        )
        star = write_new_table(small, new_target(spark, "links"))
        after = _checksum(star)
        if after == before:
            break
        before = after
    centres = star.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return star.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(centres)
