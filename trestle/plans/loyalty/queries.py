"""The loyalty jobs run over a folder holding the raw tables.

Each function takes a SparkSession and the folder of ``purchases``,
``products`` and ``memberships`` Parquet files and returns the job's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trestle.plans.loyalty import jobs, segments, visitors
from trestle.plans.loyalty import next_item as following
from trestle.sources import new_target, read_table, write_new_table


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, name) for name in names]


def customer_spend(spark: SparkSession, root: str) -> DataFrame:
    """Total amount each customer spent on known menu items."""
    return jobs.customer_spend(*_tables(spark, root, "purchases", "products"))


def visit_days(spark: SparkSession, root: str) -> DataFrame:
    """Number of distinct purchase days of each customer."""
    return jobs.visit_days(*_tables(spark, root, "purchases"))


def approx_visit_days(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct purchase days of each customer, from a mergeable sketch."""
    return jobs.approx_visit_days(*_tables(spark, root, "purchases"))


def approx_product_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers who bought each item name."""
    return jobs.approx_product_reach(*_tables(spark, root, "purchases", "products"))


def first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's first purchase day and the smallest item name bought that day."""
    return jobs.first_purchase(*_tables(spark, root, "purchases", "products"))


def top_product(spark: SparkSession, root: str) -> DataFrame:
    """The most purchased item name and how often it was bought."""
    return jobs.top_product(*_tables(spark, root, "purchases", "products"))


def favorite_products(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's most often bought item names, ties kept."""
    return jobs.favorite_products(*_tables(spark, root, "purchases", "products"))


def first_purchase_as_member(spark: SparkSession, root: str) -> DataFrame:
    """What each member bought on their first purchase day on or after joining."""
    return jobs.first_purchase_as_member(
        *_tables(spark, root, "purchases", "products", "memberships")
    )


def last_purchase_before_joining(spark: SparkSession, root: str) -> DataFrame:
    """What each member bought on their last purchase day before joining."""
    return jobs.last_purchase_before_joining(
        *_tables(spark, root, "purchases", "products", "memberships")
    )


def spend_before_joining(spark: SparkSession, root: str) -> DataFrame:
    """Items bought and amount spent by each member before joining."""
    return jobs.spend_before_joining(*_tables(spark, root, "purchases", "products", "memberships"))


def member_visit_gap(spark: SparkSession, root: str) -> DataFrame:
    """Each membership's first purchase day on or after joining and the days it took."""
    return jobs.member_visit_gap(*_tables(spark, root, "purchases", "memberships"))


def member_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's new members who still buy in each month after."""
    return jobs.member_retention(*_tables(spark, root, "purchases", "memberships"))


def items_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Item names that guests order together, with support, confidence and lift."""
    return jobs.items_bought_together(*_tables(spark, root, "order_lines", "products"))


def loyalty_points(spark: SparkSession, root: str) -> DataFrame:
    """Points of every customer: ten per unit of price, doubled for sushi."""
    return jobs.loyalty_points(*_tables(spark, root, "purchases", "products"))


def promo_points(spark: SparkSession, root: str) -> DataFrame:
    """Members' January 2021 points, doubled in the first week of membership or for sushi."""
    return jobs.promo_points(*_tables(spark, root, "purchases", "products", "memberships"))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per customer: spend, visit days, points and membership."""
    return jobs.customer_summary(*_tables(spark, root, "purchases", "products", "memberships"))


def loyalty_case_study(spark: SparkSession, root: str) -> DataFrame:
    """All ten answers from one scan of purchases.

    The compacted purchases are written once to the work folder and every
    answer reads that table, instead of each re-reading the raw history.
    """
    purchases, products, memberships = _tables(spark, root, "purchases", "products", "memberships")
    compact = write_new_table(
        jobs.compact_purchases(purchases), new_target(spark, "compact_purchases")
    )
    return jobs.loyalty_case_study(compact, products, memberships)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Every customer scored by how recently, how often and for how much they buy."""
    return segments.customer_segments(*_tables(spark, root, "purchases", "products"))


def member_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of members still buying after each number of days since they joined."""
    return segments.member_survival(*_tables(spark, root, "purchases", "memberships"))


def next_item(spark: SparkSession, root: str) -> DataFrame:
    """The menu item that each customer will most likely order next."""
    return following.next_item(*_tables(spark, root, "order_lines", "products"))


def visitors_of_any_period(spark: SparkSession, root: str) -> DataFrame:
    """Different customers in every span of months, from stored daily summaries alone."""
    days = visitors.daily_visitors(*_tables(spark, root, "purchases"))
    return visitors.visitors_of_month_spans(write_new_table(days, new_target(spark, "daily-visitors")))
