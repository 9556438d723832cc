"""Scoring customers for offers, and how long members stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trestle.operators.ranks import share_thresholds
from trestle.sources import new_target, write_new_table

#: Days without a purchase after which a member counts as gone.
QUIET_DAYS = 90


def customer_segments(purchases: DataFrame, products: DataFrame, scores: int = 5) -> DataFrame:
    """Recency, frequency and money spent of every customer, each scored from 1 to ``scores``.

    A score is 1 plus the whole part of ``scores`` times the share of customers with
    a strictly smaller value, so equal values share a score. Customers without a
    dated purchase are left out. Days count whatever was bought, money only for
    products on the menu.

    Columns: customer_id, last_visit, customer_visits, total_amount, recency_score,
    frequency_score, monetary_score.
    """
    spent = F.sum(F.col("price").cast("bigint"))
    profile = (
        purchases.join(products.select("product_id", "price"), "product_id", "left")
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_visit"),
            F.count_distinct("order_date").alias("customer_visits"),
            F.coalesce(spent, F.lit(0)).alias("total_amount"),
        )
        .where(F.col("last_visit").isNotNull())
    )
    # Read twice: for the thresholds and for the answer.
    customers = write_new_table(profile, new_target(purchases.sparkSession, "customer-profiles"))
    last_day = F.unix_date("last_visit").cast("bigint").alias("last_day")
    measures = customers.select(last_day, "customer_visits", "total_amount")
    thresholds = share_thresholds(measures, measures.columns, scores)

    def score(value: Column, name: str) -> Column:
        passed = [(value >= F.lit(least)).cast("int") for least in thresholds[name]]
        return sum(passed, F.lit(1)).cast("int")

    return customers.select(
        "*",
        score(F.unix_date("last_visit"), "last_day").alias("recency_score"),
        score(F.col("customer_visits"), "customer_visits").alias("frequency_score"),
        score(F.col("total_amount"), "total_amount").alias("monetary_score"),
    )


def member_survival(purchases: DataFrame, memberships: DataFrame, quiet_days: int = QUIET_DAYS) -> DataFrame:
    """Share of members still active after each number of days (Kaplan-Meier estimate).

    A member joins on the earliest join_date and is followed to the last purchase,
    if that is on or after it. Members whose last purchase lies more than
    ``quiet_days`` before the end of the purchases have stopped; of the others only
    the time so far is known.

    Columns: days_since_joining, at_risk (members followed that long or longer),
    stopped, still_buying (members followed exactly that long), survival.
    """
    joined = memberships.where("join_date IS NOT NULL").groupBy("customer_id").agg(F.min("join_date").alias("join_date"))
    last = purchases.groupBy("customer_id").agg(F.max("order_date").alias("last_day"))
    end: dt.date | None = purchases.agg(F.max("order_date")).head()[0]
    gone = F.datediff(F.lit(end).cast("date"), "last_day") > quiet_days
    lengths = (
        last.join(joined, "customer_id")
        .where(F.col("last_day") >= F.col("join_date"))
        .groupBy(F.datediff("last_day", "join_date").alias("days"))
        .agg(F.count_if(gone).alias("stopped"), F.count_if(~gone).alias("still_buying"))
    )
    # One row for each length in days.
    rows, survival = [], 1.0
    counted = sorted(map(tuple, lengths.collect()))
    at_risk = sum(stopped + still for _, stopped, still in counted)
    for days, stopped, still in counted:
        survival *= 1 - stopped / at_risk
        rows.append((days, at_risk, stopped, still, survival))
        at_risk -= stopped + still
    return purchases.sparkSession.createDataFrame(
        rows, "days_since_joining int, at_risk bigint, stopped bigint, still_buying bigint, survival double"
    )
