"""The daily-series jobs run over a folder holding the raw tables.

Each function takes a SparkSession and the folder of the ``daily_outcomes``
and ``daily_doses`` Parquet files and returns the job's result. Jobs that
write (staging, typed loads) write under the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trestle.plans.timeseries import jobs, lasting_view, loading, nowcast, phases, similar_curves
from trestle.sources import new_target, read_table, table_path


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "daily_outcomes")


def _both(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return _outcomes(spark, root), read_table(spark, root, "daily_doses")


def location_rows(spark: SparkSession, root: str) -> DataFrame:
    """All location-level outcome rows, ordered by location and date."""
    return jobs.location_rows(_outcomes(spark, root))


def core_series(spark: SparkSession, root: str) -> DataFrame:
    """The core daily columns of each location, ordered by location and date."""
    return jobs.core_series(_outcomes(spark, root))


def fatality_rate(spark: SparkSession, root: str) -> DataFrame:
    """Daily cumulative deaths as a percentage of cumulative cases, per location."""
    return jobs.fatality_rate(_outcomes(spark, root))


def fatality_rate_for_location(spark: SparkSession, root: str) -> DataFrame:
    """The fatality rate for locations containing 'malta', ignoring case."""
    return jobs.fatality_rate_for(_outcomes(spark, root))


def fatality_rate_label(spark: SparkSession, root: str) -> DataFrame:
    """The fatality rate for matching locations, printed like 2.50%."""
    return jobs.fatality_rate_label(_outcomes(spark, root))


def infection_rate_label(spark: SparkSession, root: str) -> DataFrame:
    """Share of the population infected so far for matching locations, printed like 2.50%."""
    return jobs.infection_rate_label(_outcomes(spark, root))


def peak_infection_rate(spark: SparkSession, root: str) -> DataFrame:
    """Locations whose peak share infected reaches 60 percent, highest first."""
    return jobs.peak_infection_rate(_outcomes(spark, root))


def peak_deaths_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Highest cumulative death count of each location, largest first."""
    return jobs.peak_deaths_by_location(_outcomes(spark, root))


def peak_deaths_by_continent(spark: SparkSession, root: str) -> DataFrame:
    """Worst single location's death count in each continent, largest first."""
    return jobs.peak_deaths_by_continent(_outcomes(spark, root))


def daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """New cases and deaths summed per day, with the day's death percentage."""
    return jobs.daily_totals(_outcomes(spark, root))


def continent_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """New cases and deaths summed per continent and day, with the death percentage."""
    return jobs.continent_daily_totals(_outcomes(spark, root))


def grand_totals(spark: SparkSession, root: str) -> DataFrame:
    """New cases and deaths summed over everything, with the overall death percentage."""
    return jobs.grand_totals(_outcomes(spark, root))


def running_doses(spark: SparkSession, root: str) -> DataFrame:
    """Outcome and dose rows paired per location and day with the running dose total."""
    return jobs.running_doses(*_both(spark, root))


def running_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Running doses with the running total as a percentage of population."""
    return jobs.running_coverage(*_both(spark, root))


def staged_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Running coverage, regions included, through a typed staging table read back."""
    return jobs.staged_coverage(*_both(spark, root))


def coverage_view(spark: SparkSession, root: str) -> DataFrame:
    """Running doses published under a view name and read back from it."""
    return jobs.coverage_view(*_both(spark, root))


def latest_coverage_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Each location's running doses and coverage at its latest paired day."""
    return jobs.latest_coverage_by_location(*_both(spark, root))


def location_summary(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per location: peaks of cases, deaths and share infected, latest coverage."""
    return jobs.location_summary(*_both(spark, root))


def weekly_case_average(spark: SparkSession, root: str) -> DataFrame:
    """Daily new cases and deaths per location, as last reported, with their trailing 7-day averages."""
    return jobs.weekly_case_average(read_table(spark, root, "outcome_reports"))


def reconcile_case_totals(spark: SparkSession, root: str) -> DataFrame:
    """Days on which a location's published case total disagrees with its daily counts."""
    return jobs.case_total_mismatches(read_table(spark, root, "outcome_reports"))


def fatality_by_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How deadly reported cases were at each tenth of vaccination coverage."""
    return jobs.fatality_by_coverage(*_both(spark, root))


def load_daily_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Typed outcome table (counts as bigint) written to a new target; unreadable rows quarantined."""
    target = new_target(spark, "daily_outcomes_typed")
    return loading.load_daily_outcomes(spark, table_path(root, "daily_outcomes"), target).table


def load_daily_doses(spark: SparkSession, root: str) -> DataFrame:
    """Typed dose table (doses as bigint) written to a new target; unreadable rows quarantined."""
    target = new_target(spark, "daily_doses_typed")
    return loading.load_daily_doses(spark, table_path(root, "daily_doses"), target).table


def latest_restated_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One outcome row per location and day, the latest one reported."""
    return jobs.latest_reports(read_table(spark, root, "outcome_reports"))


def lasting_coverage_view(spark: SparkSession, root: str) -> DataFrame:
    """Running doses stored as a lasting view, as another session reads it by name."""
    lasting_view.store_coverage_view(spark, root)
    return spark.newSession().table(lasting_view.LASTING_VIEW)


def case_nowcast(spark: SparkSession, root: str) -> DataFrame:
    """Cases known of each day, and the number expected once late reports are in."""
    return nowcast.case_nowcast(read_table(spark, root, "outcome_reports"))


def outbreak_phases(spark: SparkSession, root: str) -> DataFrame:
    """Each location's epidemic cut into phases of steady growth or decline."""
    return phases.outbreak_phases(read_table(spark, root, "outcome_reports"))


def similar_epidemic_curves(spark: SparkSession, root: str) -> DataFrame:
    """For each location, the places whose weekly new cases ran the most similar course."""
    return similar_curves.similar_epidemic_curves(read_table(spark, root, "outcome_reports"))
