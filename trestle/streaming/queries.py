"""The streaming jobs run over a folder holding the raw tables.

Each function streams the whole table, stored as one file or as a folder, runs until all available input is processed, and returns
the table the stream keeps current. Targets and checkpoints are fresh folders
under the session's work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trestle.sources import new_target, read_table, stream_path, table_path
from trestle.streaming import streams


def _source(root: str, name: str) -> streams.FileSource:
    return streams.FileSource(stream_path(table_path(root, name)), "*.parquet")


def _places(spark: SparkSession, label: str) -> tuple[str, str]:
    base = new_target(spark, label)
    return f"{base}/table", f"{base}/checkpoint"


def streaming_customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's total spend, kept current by a stream over the purchase files."""
    target, checkpoint = _places(spark, "streaming_customer_spend")
    job = streams.stream_customer_spend(
        spark, _source(root, "purchases"), read_table(spark, root, "products"), target, checkpoint
    )
    return job.result()


def visit_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's streaks of regular visits, kept current by a stream over the purchase files."""
    target, checkpoint = _places(spark, "visit_streaks")
    return streams.stream_visit_streaks(spark, _source(root, "purchases"), target, checkpoint).result()


def streaming_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily totals kept current by a stream over the outcome files, late rows included."""
    target, checkpoint = _places(spark, "streaming_daily_totals")
    job = streams.stream_daily_totals(spark, _source(root, "daily_outcomes"), target, checkpoint)
    return job.result().orderBy("date")


def streaming_running_doses(spark: SparkSession, root: str) -> DataFrame:
    """Running dose totals kept current by streams over the outcome and dose files."""
    target, checkpoint = _places(spark, "streaming_running_doses")
    job = streams.stream_running_doses(
        spark, _source(root, "daily_outcomes"), _source(root, "daily_doses"), target, checkpoint
    )
    return job.result()


def streaming_sale_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One record per repeated sale (lowest UniqueID), kept by a stream over the sales files."""
    target, checkpoint = _places(spark, "streaming_sale_dedupe")
    job = streams.stream_sale_dedupe(spark, _source(root, "property_sales"), target, checkpoint)
    return job.result()
