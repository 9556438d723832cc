"""Places whose epidemic ran a similar course, found through an index of curve shapes.

A curve holds a location's new cases of each week. Curves are scaled to mean 0 and
length 1, so their product is their correlation and the size of a place plays no
part. Comparing every two places would take the square of their number. Instead
some curves serve as centres of cells: every curve is filed under its closest centre
and looks for similar ones in the cells of a few centres close to it. How many cells
that takes is measured on a sample whose most similar curves are found among all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trestle.plans.timeseries.jobs import latest_reports, location_level
from trestle.sources import new_target, write_new_table

#: Most similar places listed for each place.
CLOSEST = 5
#: Share of the most similar curves of the sample that must lie in the cells looked at.
FOUND_SHARE = 0.98
#: Curves whose most similar ones are sought among all, and the most centres there can be.
SAMPLE_CURVES, MOST_CENTRES = 256, 1 << 14
#: Curves on either side that one task compares at a time.
BLOCK_CURVES = 2048


def _matrix(curves: pd.Series) -> np.ndarray:
    return np.stack(curves.to_numpy()) if len(curves) else np.zeros((0, 0))


def case_curves(reports: DataFrame) -> DataFrame:
    """location and curve: its weekly new cases, scaled to mean 0 and length 1.

    Weeks run from Monday to Sunday, from the first to the last of all locations. A
    day counts as last reported; values that are missing or not finite add nothing.
    Locations with the same number in every week have no course and are left out.
    """
    week = F.floor((F.unix_date("date") + 3) / 7).cast("int")
    cases = F.when(F.abs("new_cases") < float("inf"), F.col("new_cases")).otherwise(0.0)
    weekly = location_level(latest_reports(reports)).groupBy("location", week.alias("week")).agg(F.sum(cases).alias("cases"))
    weekly = write_new_table(weekly, new_target(reports.sparkSession, "weekly-cases"))
    weeks = np.array(sorted(row.week for row in weekly.select("week").distinct().collect()), np.int64)
    # Weeks without any report are alike in all curves: one more place stands for all of them.
    unreported = int(weeks[-1] - weeks[0]) + 1 - len(weeks) if len(weeks) else 0

    def scaled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.zeros((len(batch), len(weeks) + 1))
            for row, (own_weeks, own_cases) in enumerate(zip(batch["weeks"], batch["cases"])):
                counts[row, np.searchsorted(weeks, own_weeks)] = own_cases
            reported = counts if unreported else counts[:, :-1]
            changing = reported.max(axis=1, initial=-np.inf) > reported.min(axis=1, initial=np.inf)
            counts = counts[changing]
            counts /= np.abs(counts).max(axis=1, initial=0, keepdims=True)
            counts -= counts.sum(axis=1, keepdims=True) / (len(weeks) + unreported)
            counts[:, -1] *= math.sqrt(unreported)
            counts /= np.linalg.norm(counts, axis=1, keepdims=True)
            yield pd.DataFrame({"location": batch["location"][changing].to_numpy(), "curve": list(counts)})

    listed = weekly.groupBy("location").agg(F.sort_array(F.collect_list(F.struct("week", "cases"))).alias("weekly"))
    return listed.select("location", F.col("weekly.week").alias("weeks"), F.col("weekly.cases").alias("cases")).mapInPandas(
        scaled, "location string, curve array<double>"
    )


def _filed(curves: DataFrame, centres: np.ndarray, cells: int) -> DataFrame:
    """Add to each curve the numbers of the ``cells`` centres closest to it, the closest first."""

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                order = np.argsort(-(_matrix(batch["curve"]) @ centres.T), axis=1, kind="stable")
                yield batch.assign(cells=list(order[:, :cells].astype(np.int32)))

    return curves.mapInPandas(file, "location string, curve array<double>, cells array<int>")


def _closest(found: DataFrame, of: str, count: int) -> DataFrame:
    best = Window.partitionBy(of).orderBy(F.desc("correlation"), "similar_location")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= count).drop("place")


def _top(products: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``count`` largest finite products of each row."""
    count = min(count, products.shape[1])
    columns = np.argpartition(-products, count - 1, axis=1)[:, :count]
    rows = np.repeat(np.arange(len(products)), count)
    finite = np.isfinite(products[rows, columns.ravel()])
    return rows[finite], columns.ravel()[finite]


def cells_to_search(curves: DataFrame, centres: np.ndarray, sample: pd.DataFrame, closest: int, share: float) -> int:
    """How many cells hold ``share`` of the ``closest`` curves to those of ``sample``, sought among all."""
    asked, names = _matrix(sample["curve"]), sample["location"].to_numpy()

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            products = asked @ _matrix(batch["curve"]).T
            products[names[:, None] == batch["location"].to_numpy()] = -np.inf
            rows, columns = _top(products, closest)
            yield pd.DataFrame(
                {
                    "asked": rows,
                    "similar_location": batch["location"].to_numpy()[columns],
                    "cell": np.stack(batch["cells"].to_numpy())[columns, 0],
                    "correlation": products[rows, columns],
                }
            )

    schema = "asked int, similar_location string, cell int, correlation double"
    true = _closest(_filed(curves, centres, 1).mapInPandas(compare, schema), "asked", closest).toPandas()
    if true.empty:
        return 1
    places = np.argsort(np.argsort(-(asked @ centres.T), axis=1, kind="stable"), axis=1)
    needed = places[true["asked"].to_numpy(), true["cell"].to_numpy()]
    return int(np.quantile(needed, share, method="higher")) + 1


def similar_curves(curves: DataFrame, closest: int = CLOSEST, share: float = FOUND_SHARE) -> DataFrame:
    """The ``closest`` curves to each curve, of those in the cells that it looks at.

    ``curves`` has one row per location, as :func:`case_curves` gives them. Columns:
    location, similar_location, correlation.
    """
    spark = curves.sparkSession
    centre_count = min(math.ceil(math.sqrt(curves.count())), MOST_CENTRES)
    picked = curves.orderBy(F.xxhash64("location"), "location").limit(centre_count + SAMPLE_CURVES).toPandas()
    if picked.empty:
        return spark.createDataFrame([], "location string, similar_location string, correlation double")
    centres = _matrix(picked["curve"][:centre_count])
    cells = cells_to_search(curves, centres, picked[-SAMPLE_CURVES:], closest, share)
    filed = write_new_table(_filed(curves, centres, cells), new_target(spark, "filed-curves"))

    # A cell with many curves is dealt into blocks on both sides, and every two blocks meet.
    blocks = F.ceil(F.count("*") / BLOCK_CURVES).cast("int")
    asking = filed.select("location", "curve", F.explode("cells").alias("cell"))
    held = filed.select("location", "curve", F.get("cells", F.lit(0)).alias("cell"))
    sizes = write_new_table(
        asking.groupBy("cell").agg(blocks.alias("asking")).join(held.groupBy("cell").agg(blocks.alias("held")), "cell"),
        new_target(spark, "cell-sizes"),
    )

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        # New names for the columns, as both sides come from one table.
        return side.join(sizes, "cell").select(
            F.col("location").alias(f"{own}_location"),
            F.col("curve").alias(f"{own}_curve"),
            F.col("cell").alias(f"{own}_cell"),
            F.pmod(F.xxhash64("location"), F.col(own)).cast("int").alias(f"{own}_at_{own}"),
            F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{own}_at_{other}"),
        )

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"location": [], "similar_location": [], "correlation": []})
        names, others = left["asking_location"].to_numpy(), right["held_location"].to_numpy()
        products = _matrix(left["asking_curve"]) @ _matrix(right["held_curve"]).T
        products[names[:, None] == others] = -np.inf
        rows, columns = _top(products, closest)
        values = np.clip(products[rows, columns], -1, 1)
        return pd.DataFrame({"location": names[rows], "similar_location": others[columns], "correlation": values})

    found = (
        dealt(asking, "asking", "held")
        .groupBy("asking_cell", "asking_at_asking", "asking_at_held")
        .cogroup(dealt(held, "held", "asking").groupBy("held_cell", "held_at_asking", "held_at_held"))
        .applyInPandas(compare, "location string, similar_location string, correlation double")
    )
    return _closest(found, "location", closest)


def similar_epidemic_curves(reports: DataFrame, closest: int = CLOSEST) -> DataFrame:
    """The places with the most similar course of weekly new cases, for each place.

    Columns: location, similar_location, correlation; up to ``closest`` rows per location.
    """
    curves = write_new_table(case_curves(reports), new_target(reports.sparkSession, "case-curves"))
    return similar_curves(curves, closest)
