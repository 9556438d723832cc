"""Typed loading of the raw daily tables, with a quarantine for unreadable rows.

A row whose count text is NULL, empty or blank, or a whole number with optional
blanks around it, is loaded with its counts as bigint (empty text NULL). Any
other row goes to the quarantine table with a reason and not to the output, so
one bad value never stops a large load and never disappears silently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.functions import is_whole_number_text, whole_number
from trestle.sources import DAILY_DOSES, DAILY_OUTCOMES, read_raw, write_new_table


@dataclass(frozen=True)
class Loaded:
    """The typed table and the quarantined rows, both read back from their targets."""

    table: DataFrame
    quarantine: DataFrame


def _reason(columns: Sequence[str]) -> F.Column:
    problems = [
        F.when(~is_whole_number_text(c), F.lit(f"{c} is not a whole number")) for c in columns
    ]
    return F.concat_ws("; ", *problems)


def load_counts(raw: DataFrame, count_columns: Sequence[str], target: str) -> Loaded:
    """Split ``raw`` into a typed table under ``target``/table and a quarantine beside it."""
    readable = F.lit(True)
    for c in count_columns:
        readable = readable & is_whole_number_text(c)
    typed = raw.where(readable).withColumns({c: whole_number(c) for c in count_columns})
    rejected = raw.where(~readable).withColumn("reason", _reason(count_columns))
    table = write_new_table(typed, f"{target}/table")
    quarantine = write_new_table(rejected, f"{target}/quarantine")
    return Loaded(table, quarantine)


def load_daily_outcomes(spark: SparkSession, path: str, target: str) -> Loaded:
    """Load raw daily outcomes from ``path`` with total_cases and total_deaths as bigint."""
    raw = read_raw(spark, path, DAILY_OUTCOMES)
    return load_counts(raw, ["total_cases", "total_deaths"], target)


def load_daily_doses(spark: SparkSession, path: str, target: str) -> Loaded:
    """Load raw daily doses from ``path`` with new_vaccinations as bigint."""
    raw = read_raw(spark, path, DAILY_DOSES)
    return load_counts(raw, ["new_vaccinations"], target)
