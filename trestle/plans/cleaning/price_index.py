"""A price index from parcels that were sold more than once.

Average prices move with the mix of properties sold. Comparing each sale with the
same parcel's sale before it leaves the price level alone as the reason for change.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trestle.plans.cleaning.jobs import remove_duplicates


def resale_years(sales: DataFrame) -> DataFrame:
    """What each year's sales say about price growth since the sales before them.

    Every sale of a parcel is paired with its next one, by sale day, then UniqueID.
    Per year of the later sale and year of the earlier one: pairs and growth, the
    sum of ln(later price / earlier price). Pairs within a year say nothing about
    growth between years; they come with earlier_year = sale_year. First sales give
    a row with earlier_year NULL.
    """
    day = F.to_date("SaleDate")
    sale = F.struct(day.alias("day"), "UniqueID", F.log("SalePrice").alias("price"))
    # A parcel's sales of one year shrink to the first, the last and their number, however many they are.
    years = sales.groupBy("ParcelID", F.year(day).alias("sale_year")).agg(
        F.min(sale).alias("first"), F.max(sale).alias("last"), F.count(F.lit(1)).alias("sales")
    )
    before = Window.partitionBy("ParcelID").orderBy("sale_year")
    linked = years.select(
        "sale_year",
        F.lag("sale_year").over(before).alias("earlier_year"),
        (F.col("first.price") - F.lag("last.price").over(before)).alias("growth"),
        "sales",
    )
    between = linked.groupBy("sale_year", "earlier_year").agg(
        F.count(F.lit(1)).alias("pairs"), F.coalesce(F.sum("growth"), F.lit(0.0)).alias("growth")
    )
    within = linked.groupBy("sale_year", F.col("sale_year").alias("earlier_year")).agg(
        F.sum(F.col("sales") - 1).alias("pairs"), F.lit(0.0).alias("growth")
    )
    return between.unionByName(within)


def price_levels(links: list[tuple[int, int, int, float]], first: int) -> dict[int, float]:
    """Levels of all years that ``links`` connect to ``first``, whose level is 0.

    A link has a later year, an earlier one, its pairs and their summed growth. The
    levels fit the growth of all pairs best, by least squares.
    """
    neighbours: dict[int, set[int]] = {}
    for later, earlier, _, _ in links:
        neighbours.setdefault(later, set()).add(earlier)
        neighbours.setdefault(earlier, set()).add(later)
    linked, ahead = {first}, [first]
    while ahead:
        new = neighbours.get(ahead.pop(), set()) - linked
        linked |= new
        ahead.extend(new)
    place = {year: at for at, year in enumerate(sorted(linked - {first}))}
    weights, growth = np.zeros((len(place), len(place))), np.zeros(len(place))
    for later, earlier, pairs, grown in links:
        if later not in linked:
            continue
        one, other = place.get(later), place.get(earlier)
        for year, sign in ((one, 1), (other, -1)):
            if year is not None:
                weights[year, year] += pairs
                growth[year] += sign * grown
        if one is not None and other is not None:
            weights[one, other] -= pairs
            weights[other, one] -= pairs
    levels = np.linalg.solve(weights, growth) if place else growth
    return {first: 0.0, **{year: float(levels[at]) for year, at in place.items()}}


def repeat_sales_index(sales: DataFrame) -> DataFrame:
    """Price level of each year with a sale, 100 for the earliest.

    Repeated records of a sale count once; sales without a finite price above 0 or
    without a date are left out. price_index is NULL for a year that no chain of
    resales links to the earliest.

    Columns: sale_year, pairs (resales in that year), price_index.
    """
    price = F.col("SalePrice")
    priced = remove_duplicates(sales).where((price > 0) & (price < float("inf")) & F.col("SaleDate").isNotNull())
    # One row per pair of calendar years.
    rows = resale_years(priced).collect()
    years = sorted({row["sale_year"] for row in rows})
    pairs = dict.fromkeys(years, 0)
    for row in rows:
        if row["earlier_year"] is not None:
            pairs[row["sale_year"]] += row["pairs"]
    links = [tuple(row) for row in rows if row["earlier_year"] not in (None, row["sale_year"])]
    levels = price_levels(links, years[0]) if years else {}
    index = [(year, pairs[year], 100 * math.exp(levels[year]) if year in levels else None) for year in years]
    return sales.sparkSession.createDataFrame(index, "sale_year int, pairs bigint, price_index double")
