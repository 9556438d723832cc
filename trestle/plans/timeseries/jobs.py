"""Rates, peaks, totals and running vaccination coverage over daily series.

Inputs: ``daily_outcomes`` (one reported day of a location: iso_code,
continent, location, date, population, total_cases and total_deaths as
cumulative count text, new_cases and new_deaths as daily doubles) and
``daily_doses`` (location, date, new_vaccinations as count text).

Rows with a NULL continent are regional aggregates that would double count the
locations inside them, so every job but the staged coverage leaves them out.
Count text is read with surrounding blanks removed and empty text as NULL.
Ratios are computed on doubles as ``a / b * 100`` and are NULL for a zero or
NULL divisor. Repeated and restated rows all count, as they arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trestle.functions import percent_label, ratio_percent, whole_number
from trestle.operators import running_pair_totals
from trestle.sources import COVERAGE_STAGING, publish_view, stage_table

# Default location pattern of the single-location questions, matched ignoring case.
LOCATION_PATTERN = "%malta%"
# Peak share of population infected, in percent, that a location must reach.
MIN_INFECTED_PERCENT = 60.0
STAGING_TABLE = "percent_population_vaccinated"
COVERAGE_VIEW = "percent_population_vaccinated_view"


def location_level(outcomes: DataFrame) -> DataFrame:
    """Rows of single locations: those with a continent."""
    return outcomes.where(F.col("continent").isNotNull())


def _cases() -> Column:
    return whole_number("total_cases")


def _deaths(dtype: str = "bigint") -> Column:
    return whole_number("total_deaths", dtype)


def _by_location_and_date(df: DataFrame) -> DataFrame:
    return df.orderBy("location", "date")


def location_rows(outcomes: DataFrame) -> DataFrame:
    """Every location-level row with all columns, ordered by the 3rd and 4th columns.

    Those are location and date in the raw layout.
    """
    kept = location_level(outcomes)
    return kept.orderBy(kept.columns[2], kept.columns[3])


def core_series(outcomes: DataFrame) -> DataFrame:
    """location, date, total_cases, new_cases, total_deaths, population, ordered by location and date."""
    return _by_location_and_date(
        location_level(outcomes).select(
            "location", "date", "total_cases", "new_cases", "total_deaths", "population"
        )
    )


def _fatality(outcomes: DataFrame) -> DataFrame:
    return location_level(outcomes).select(
        "location",
        "date",
        "total_cases",
        "total_deaths",
        ratio_percent(_deaths(), _cases()).alias("death_percentage"),
    )


def fatality_rate(outcomes: DataFrame) -> DataFrame:
    """Daily case fatality rate: cumulative deaths as a percentage of cumulative cases."""
    return _by_location_and_date(_fatality(outcomes))


def _matching(outcomes: DataFrame, pattern: str) -> DataFrame:
    return outcomes.where(F.col("location").ilike(pattern))


def fatality_rate_for(outcomes: DataFrame, pattern: str = LOCATION_PATTERN) -> DataFrame:
    """:func:`fatality_rate` for locations matching ``pattern``, ignoring case."""
    return _by_location_and_date(_fatality(_matching(outcomes, pattern)))


def fatality_rate_label(outcomes: DataFrame, pattern: str = LOCATION_PATTERN) -> DataFrame:
    """:func:`fatality_rate_for` with the rate printed as text such as ``2.50%``."""
    rates = _fatality(_matching(outcomes, pattern))
    return _by_location_and_date(
        rates.withColumn("death_percentage", percent_label("death_percentage"))
    )


def infection_rate_label(outcomes: DataFrame, pattern: str = LOCATION_PATTERN) -> DataFrame:
    """location, date, population, total_cases and the share infected as a label like ``2.50%``."""
    rows = location_level(_matching(outcomes, pattern))
    return _by_location_and_date(
        rows.select(
            "location",
            "date",
            "population",
            "total_cases",
            percent_label(ratio_percent(_cases(), "population")).alias(
                "percent_population_infected"
            ),
        )
    )


def peak_infection_rate(
    outcomes: DataFrame, min_percent: float = MIN_INFECTED_PERCENT
) -> DataFrame:
    """Per (location, population): peak cases and peak share infected, if at least ``min_percent``.

    Highest share first. Cases compare as numbers, so 999 is below 1000.
    """
    peaks = location_level(outcomes).groupBy("location", "population").agg(
        F.max(_cases()).alias("highest_infection_count"),
        (F.max(F.try_divide(_cases().cast("double"), F.col("population").cast("double")))
         * F.lit(100)).alias("percent_population_infected"),
    )
    return peaks.where(F.col("percent_population_infected") >= F.lit(min_percent)).orderBy(
        F.desc("percent_population_infected")
    )


def peak_deaths_by_location(outcomes: DataFrame) -> DataFrame:
    """location, total_death_count: highest cumulative deaths as a 32-bit count, largest first."""
    return location_level(outcomes).groupBy("location").agg(
        F.max(_deaths("int")).alias("total_death_count")
    ).orderBy(F.desc_nulls_last("total_death_count"))


def peak_deaths_by_continent(outcomes: DataFrame) -> DataFrame:
    """continent, total_death_count: the worst single location's count, not a continent sum."""
    return location_level(outcomes).groupBy("continent").agg(
        F.max(_deaths("int")).alias("total_death_count")
    ).orderBy(F.desc_nulls_last("total_death_count"))


def _totals(df: DataFrame, keys: list[str]) -> DataFrame:
    sums = [
        F.sum("new_cases").alias("total_cases"),
        F.sum("new_deaths").alias("total_deaths"),
    ]
    grouped = df.groupBy(*keys).agg(*sums) if keys else df.agg(*sums)
    return grouped.withColumn(
        "death_percentage", ratio_percent("total_deaths", "total_cases")
    )


def daily_totals(outcomes: DataFrame) -> DataFrame:
    """date, total_cases, total_deaths, death_percentage summed over locations, by date."""
    return _totals(location_level(outcomes), ["date"]).orderBy("date")


def continent_daily_totals(outcomes: DataFrame) -> DataFrame:
    """continent, date and the daily totals of :func:`daily_totals` per continent."""
    return _totals(location_level(outcomes), ["continent", "date"])


def grand_totals(outcomes: DataFrame) -> DataFrame:
    """total_cases, total_deaths, death_percentage over all location rows; always one row."""
    return _totals(location_level(outcomes), [])


def _doses() -> Column:
    return whole_number("new_vaccinations")


def _coverage_days(outcomes: DataFrame, doses: DataFrame) -> DataFrame:
    """One row per paired (location, date): running doses and the day's population."""
    return running_pair_totals(
        outcomes,
        doses,
        ["location"],
        "date",
        _doses(),
        "rolling_people_vaccinated",
        {"population": F.max("population")},
    )


def _running_doses(outcomes: DataFrame, doses: DataFrame) -> DataFrame:
    pairs = outcomes.select("continent", "location", "date", "population").join(
        doses.select("location", "date", "new_vaccinations"), ["location", "date"]
    )
    totals = _coverage_days(outcomes, doses).drop("population")
    return pairs.join(totals, ["location", "date"]).select(
        "continent",
        "location",
        "date",
        "population",
        "new_vaccinations",
        F.col("rolling_people_vaccinated").cast("bigint").alias("rolling_people_vaccinated"),
    )


def running_doses(outcomes: DataFrame, doses: DataFrame, ordered: bool = True) -> DataFrame:
    """Each location-level outcome row paired with each dose row of the same location and date.

    rolling_people_vaccinated sums the doses over the location's pairs up to and
    including the date; pairs of one date share it, it is NULL before the first
    dose and carries over days without one. Sums are exact 64-bit integers.
    """
    result = _running_doses(location_level(outcomes), doses)
    return _by_location_and_date(result) if ordered else result


def _with_coverage(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "percent_vaccinated", ratio_percent("rolling_people_vaccinated", "population")
    )


def running_coverage(outcomes: DataFrame, doses: DataFrame) -> DataFrame:
    """:func:`running_doses`, unordered, plus the running total as a percentage of population."""
    return _with_coverage(running_doses(outcomes, doses, ordered=False))


def staged_coverage(
    outcomes: DataFrame, doses: DataFrame, name: str = STAGING_TABLE, path: str | None = None
) -> DataFrame:
    """Running coverage through a typed staging table, region rows included.

    The staged date is a timestamp at midnight and the counts are whole
    decimals; the percentage is computed on the rows read back.
    """
    rows = _running_doses(outcomes, doses).withColumn(
        "new_vaccinations", whole_number("new_vaccinations", "decimal(18,0)")
    )
    staged = stage_table(rows, COVERAGE_STAGING, name, path)
    return staged.withColumn(
        "percent_vaccinated", ratio_percent("rolling_people_vaccinated", "population")
    )


def coverage_view(outcomes: DataFrame, doses: DataFrame, name: str = COVERAGE_VIEW) -> DataFrame:
    """Publish :func:`running_doses` (unordered) under view ``name`` and read it back."""
    return publish_view(running_doses(outcomes, doses, ordered=False), name)


def latest_coverage_by_location(outcomes: DataFrame, doses: DataFrame) -> DataFrame:
    """location, date, rolling_people_vaccinated, percent_vaccinated at its latest paired date."""
    days = _with_coverage(_coverage_days(location_level(outcomes), doses))
    latest = days.groupBy("location").agg(
        F.max(F.struct("date", "rolling_people_vaccinated", "percent_vaccinated")).alias("_last")
    )
    return latest.select(
        "location",
        F.col("_last.date").alias("date"),
        F.col("_last.rolling_people_vaccinated").cast("bigint").alias("rolling_people_vaccinated"),
        F.col("_last.percent_vaccinated").alias("percent_vaccinated"),
    )


def location_summary(outcomes: DataFrame, doses: DataFrame) -> DataFrame:
    """One row per location: peak cases, peak deaths, peak share infected, latest coverage."""
    peaks = location_level(outcomes).groupBy("location").agg(
        F.max(_cases()).alias("highest_infection_count"),
        F.max(_deaths()).alias("total_death_count"),
        (F.max(F.try_divide(_cases().cast("double"), F.col("population").cast("double")))
         * F.lit(100)).alias("percent_population_infected"),
    )
    coverage = latest_coverage_by_location(outcomes, doses).select(
        "location", F.col("percent_vaccinated").alias("latest_percent_vaccinated")
    )
    return peaks.join(coverage, "location", "left")


def latest_reports(reports: DataFrame) -> DataFrame:
    """The latest report of each location and day, without its report columns.

    Of reports with the same time the one with the largest id counts. All values
    are those of that one report, its NULLs included.
    """
    values = [name for name in reports.columns if name not in ("report_id", "reported_at")]
    keys = ["location", "date"]
    others = [name for name in values if name not in keys]
    latest = reports.groupBy(*keys).agg(
        F.max(F.struct("reported_at", "report_id", *others)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*values)


def weekly_case_average(reports: DataFrame, days: int = 7) -> DataFrame:
    """Per location and date: the day's new cases and deaths and their trailing ``days``-day average.

    A day counts once, as last reported. The average is over those calendar days
    from ``date - (days - 1)`` to ``date`` that have a value; NULL if none has.
    """
    trailing = (
        Window.partitionBy("location")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-(days - 1), Window.currentRow)
    )
    return location_level(latest_reports(reports)).select(
        "location",
        "date",
        "new_cases",
        "new_deaths",
        F.avg("new_cases").over(trailing).alias("new_cases_avg"),
        F.avg("new_deaths").over(trailing).alias("new_deaths_avg"),
    )


def case_total_mismatches(reports: DataFrame, tolerance: float = 0.5) -> DataFrame:
    """Days on which a location's cumulative cases disagree with its daily counts.

    Each published total is compared with the one before it plus the new cases of
    the days since. Where one of these days is missing or has no finite count,
    nothing can be said and the day is left out. Differences below ``tolerance``
    are none.

    Columns: location, date, previous_date, reported_total, expected_total,
    difference (reported minus expected).
    """
    by_day = Window.partitionBy("location").orderBy("date")
    counted = F.when(F.abs("new_cases") < float("inf"), F.col("new_cases"))
    days = latest_reports(reports).select("location", "date", _cases().alias("total"), counted.alias("new"))
    # A stretch runs from the day after one total to the day of the next.
    stretches = (
        days.withColumn("stretch", F.count("total").over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
        .groupBy("location", "stretch")
        .agg(
            F.max(F.when(F.col("total").isNotNull(), F.col("date"))).alias("date"),
            F.max("total").alias("reported_total"),
            F.sum("new").alias("added"),
            F.count("new").alias("counted_days"),
        )
        .where(F.col("date").isNotNull())
    )
    compared = stretches.select(
        "*",
        F.lag("date").over(by_day).alias("previous_date"),
        (F.lag("reported_total").over(by_day) + F.col("added")).alias("expected_total"),
    ).where(F.col("counted_days") == F.datediff("date", "previous_date"))
    difference = F.col("reported_total") - F.col("expected_total")
    return compared.where(F.abs(difference) >= tolerance).select(
        "location", "date", "previous_date", "reported_total", "expected_total", difference.alias("difference")
    )


def fatality_by_coverage(outcomes: DataFrame, doses: DataFrame, band: int = 10) -> DataFrame:
    """Cases, deaths and their ratio by how far vaccination had come, in bands of ``band`` percent.

    The coverage of an outcome row is its location's doses up to that day as a
    percentage of its population. It can pass 100, since a person takes several
    doses. Dose rows that were sent twice count once; outcome rows all count.
    Rows without a continent or a finite, positive population are left out.

    Columns: coverage_band (lower end), location_days, total_cases,
    total_deaths, death_percentage.
    """
    population = F.col("population")
    known = location_level(outcomes).where((population > 0) & (population < float("inf")))
    days = known.groupBy("location", "date", "population").agg(
        F.count("*").alias("rows"), F.sum("new_cases").alias("cases"), F.sum("new_deaths").alias("deaths")
    )
    given = (
        doses.select("location", "date", _doses().alias("doses"))
        .distinct()
        .groupBy("location", "date")
        .agg(F.sum("doses").alias("doses"))
    )
    so_far = Window.partitionBy("location").orderBy("date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.coalesce(F.sum("doses").over(so_far), F.lit(0)).cast("double")
    covered = (
        days.unionByName(given, allowMissingColumns=True)
        .withColumn("total", total)
        .where(F.col("rows").isNotNull())
    )
    # Multiplied before it is divided, so that a coverage on the edge of a band is exact.
    lower_end = F.floor(F.col("total") * (100 / band) / population) * band
    bands = covered.groupBy(lower_end.cast("bigint").alias("coverage_band")).agg(
        F.sum("rows").alias("location_days"),
        F.sum("cases").alias("total_cases"),
        F.sum("deaths").alias("total_deaths"),
    )
    return bands.withColumn("death_percentage", ratio_percent("total_deaths", "total_cases"))
