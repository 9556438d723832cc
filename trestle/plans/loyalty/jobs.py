"""Customer and loyalty questions over purchases, the menu and memberships.

Inputs: ``purchases`` (customer_id, order_date, product_id; one row per item
bought, repeats allowed), ``products`` (product_id, product_name, price) and
``memberships`` (customer_id, join_date). All joins are inner and compare keys
exactly, so purchases of unknown products drop out, and a trailing blank in a
customer id makes another customer.

Scale. A single account may hold a large share of all purchases. Jobs that only
join the menu rely on partial aggregation after the (usually broadcast) menu
join, which keeps the hot account spread over every map task. Jobs that join
memberships on customer_id first reduce purchases to one row per (customer,
day, product) with a count, so a customer can never bring more rows to that
join than days times products, whatever the raw volume.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trestle.functions import loosely_in
from trestle.operators import expand_counts, first_per_group, top_ties

# Name of the count column of compacted purchases.
COUNT = "purchase_count"

# The item whose points are doubled, matched ignoring case and trailing blanks.
BONUS_PRODUCTS = ("sushi",)
POINTS_PER_UNIT = 10
BONUS_MULTIPLIER = 2
# The promotion period of the January question, both ends included.
PROMO_START = dt.date(2021, 1, 1)
PROMO_END = dt.date(2021, 1, 31)
PROMO_DAYS = 7


def _count(df: DataFrame) -> Column:
    return F.col(COUNT) if COUNT in df.columns else F.lit(1).cast("bigint")


def compact_purchases(purchases: DataFrame) -> DataFrame:
    """One row per (customer_id, order_date, product_id) with ``purchase_count``.

    Identical purchase rows are common; this is the map-side-combined form that
    the member jobs join, and every job here accepts it in place of raw rows.
    """
    if COUNT in purchases.columns:
        return purchases
    return purchases.groupBy("customer_id", "order_date", "product_id").agg(
        F.count(F.lit(1)).alias(COUNT)
    )


def members(memberships: DataFrame) -> DataFrame:
    """Membership rows that can pass a date test, identical rows counted once."""
    return (
        memberships.where(F.col("join_date").isNotNull())
        .select("customer_id", "join_date")
        .distinct()
    )


def _with_menu(purchases: DataFrame, products: DataFrame) -> DataFrame:
    return purchases.join(products.select("product_id", "product_name", "price"), "product_id")


def _member_purchases(
    purchases: DataFrame, products: DataFrame, memberships: DataFrame
) -> DataFrame:
    compact = compact_purchases(purchases)
    return _with_menu(compact, products).join(members(memberships), "customer_id")


def _points(price: Column, bonus: Column, rate: int, multiplier: int) -> Column:
    base = price.cast("bigint") * F.lit(rate)
    return F.when(bonus, base * F.lit(multiplier)).otherwise(base)


def customer_spend(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """customer_id, total_amount: the sum of prices of each customer's purchases."""
    joined = _with_menu(purchases, products)
    return joined.groupBy("customer_id").agg(
        F.sum(F.col("price").cast("bigint") * _count(joined)).alias("total_amount")
    )


def visit_days(purchases: DataFrame) -> DataFrame:
    """customer_id, customer_visits: distinct purchase days; unknown products count too."""
    return purchases.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("customer_visits")
    )


def approx_visit_days(purchases: DataFrame, rsd: float = 0.02) -> DataFrame:
    """As :func:`visit_days` with a HyperLogLog++ estimate of relative error ``rsd``.

    The sketch is merged map-side, so no task sees a customer's whole history.
    At ``rsd=0.02`` the sketch has 4096 registers per customer; on the test
    tables 99% of estimates lie within 5% of the exact count.
    """
    return purchases.groupBy("customer_id").agg(
        F.approx_count_distinct("order_date", rsd).alias("customer_visits")
    )


def approx_product_reach(purchases: DataFrame, products: DataFrame, rsd: float = 0.02) -> DataFrame:
    """product_name, customers: estimated distinct customers who bought each item name."""
    return _with_menu(purchases, products).groupBy("product_name").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers")
    )


def first_purchase(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """customer_id, order_date, product_name: the earliest purchase of each customer.

    Exactly one row per customer: ties on the day go to the smallest name.
    Purchases without a date are left out.
    """
    dated = _with_menu(purchases.where(F.col("order_date").isNotNull()), products)
    return first_per_group(dated, ["customer_id"], ["order_date"], ["product_name"])


def top_product(purchases: DataFrame, products: DataFrame, n: int = 1) -> DataFrame:
    """product_name, orders: the ``n`` most purchased names, ties to the smallest name."""
    joined = _with_menu(purchases, products)
    counts = joined.groupBy("product_name").agg(F.sum(_count(joined)).alias("orders"))
    return counts.orderBy(F.desc("orders"), F.asc("product_name")).limit(n)


def favorite_products(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """customer_id, product_name: each customer's most often bought names, ties kept.

    The count of a name is its number of purchases with a date. Counting first
    leaves at most one row per (customer, name) for the ranking window.
    """
    joined = _with_menu(purchases, products)
    dated = F.when(F.col("order_date").isNotNull(), _count(joined)).otherwise(F.lit(0))
    counts = joined.groupBy("customer_id", "product_name").agg(F.sum(dated).alias("_times"))
    return top_ties(counts, ["customer_id"], F.desc("_times")).select(
        "customer_id", "product_name"
    )


def _member_day_items(
    purchases: DataFrame,
    products: DataFrame,
    memberships: DataFrame,
    in_window: Column,
    order: Column,
) -> DataFrame:
    pairs = _member_purchases(purchases, products, memberships).where(in_window)
    best_day = top_ties(pairs, ["customer_id"], order)
    return expand_counts(best_day.select("customer_id", "product_name", COUNT), COUNT)


def first_purchase_as_member(
    purchases: DataFrame, products: DataFrame, memberships: DataFrame
) -> DataFrame:
    """customer_id, product_name of every purchase on a member's first day on or after joining.

    Repeated purchases stay repeated.
    """
    return _member_day_items(
        purchases,
        products,
        memberships,
        F.col("order_date") >= F.col("join_date"),
        F.asc("order_date"),
    )


def last_purchase_before_joining(
    purchases: DataFrame, products: DataFrame, memberships: DataFrame
) -> DataFrame:
    """customer_id, product_name of every purchase on a member's last day before joining."""
    return _member_day_items(
        purchases,
        products,
        memberships,
        F.col("order_date") < F.col("join_date"),
        F.desc("order_date"),
    )


def member_visit_gap(purchases: DataFrame, memberships: DataFrame) -> DataFrame:
    """customer_id, join_date, first_member_visit, days_to_first_visit for each membership.

    The first visit is the earliest purchase day on or after joining, whatever
    was bought; memberships without one give no row.
    """
    days = purchases.select("customer_id", "order_date").distinct()
    joined = memberships.where("join_date IS NOT NULL").select("customer_id", "join_date").distinct()
    pairs = days.join(joined, "customer_id").where(F.col("order_date") >= F.col("join_date"))
    firsts = pairs.groupBy("customer_id", "join_date").agg(
        F.min("order_date").alias("first_member_visit")
    )
    return firsts.withColumn(
        "days_to_first_visit", F.datediff("first_member_visit", "join_date")
    )


def member_retention(purchases: DataFrame, memberships: DataFrame) -> DataFrame:
    """How many members who joined in a month buy in each calendar month from then on.

    A member joins on their earliest join_date, and purchases before it do not
    count. Months in which no member of the group buys give no row.

    Columns: join_month, months_since, members, active_members, retention.
    """
    joined = (
        memberships.where(F.col("join_date").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("join_date").alias("join_date"))
        .withColumn("join_month", F.trunc("join_date", "month"))
    )
    # The last purchase of a month tells whether the month has one since joining.
    bought = purchases.groupBy("customer_id", F.trunc("order_date", "month").alias("month")).agg(
        F.max("order_date").alias("last_day")
    )
    months = (F.year("month") - F.year("join_month")) * 12 + F.month("month") - F.month("join_month")
    active = (
        bought.join(joined, "customer_id")
        .where(F.col("last_day") >= F.col("join_date"))
        .groupBy("join_month", months.cast("int").alias("months_since"))
        .agg(F.count("*").alias("active_members"))
    )
    groups = joined.groupBy("join_month").agg(F.count("*").alias("members"))
    return active.join(groups, "join_month").select(
        "join_month",
        "months_since",
        "members",
        "active_members",
        (F.col("active_members") / F.col("members")).alias("retention"),
    )


def items_bought_together(order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every ordered pair of item names that some order holds, and how closely they go together.

    An order holds a name or does not, however many of its lines have it. So an
    order brings at most as many names as the menu has.

    Columns: product_name, other_product, orders_together, support (share of all
    orders with both), confidence (share of the orders with product_name that
    hold the other too) and lift (confidence against the other's share of all).
    """
    orders = (
        order_lines.join(products.select("product_id", "product_name"), "product_id")
        .groupBy("order_id")
        .agg(F.collect_set("product_name").alias("names"))
    )
    # With itself, a name is counted in all orders that hold it.
    together = (
        orders.select("names", F.explode("names").alias("product_name"))
        .select("product_name", F.explode("names").alias("other_product"))
        .groupBy("product_name", "other_product")
        .agg(F.count("*").alias("orders_together"))
    )
    single = together.where(F.col("product_name") == F.col("other_product"))
    own = single.select("product_name", F.col("orders_together").alias("own_orders"))
    other = single.select("other_product", F.col("orders_together").alias("other_orders"))
    total = orders.agg(F.count("*")).scalar()
    return (
        together.where(F.col("product_name") != F.col("other_product"))
        .join(own, "product_name")
        .join(other, "other_product")
        .withColumn("all_orders", total)
        .withColumn("confidence", F.col("orders_together") / F.col("own_orders"))
        .select(
            "product_name",
            "other_product",
            "orders_together",
            (F.col("orders_together") / F.col("all_orders")).alias("support"),
            "confidence",
            (F.col("confidence") / (F.col("other_orders") / F.col("all_orders"))).alias("lift"),
        )
    )


def spend_before_joining(
    purchases: DataFrame, products: DataFrame, memberships: DataFrame
) -> DataFrame:
    """customer_id, total_items, amount_spent over a member's purchases before joining."""
    pairs = _member_purchases(purchases, products, memberships).where(
        F.col("order_date") < F.col("join_date")
    )
    return pairs.groupBy("customer_id").agg(
        F.sum(COUNT).alias("total_items"),
        F.sum(F.col("price").cast("bigint") * F.col(COUNT)).alias("amount_spent"),
    )


def loyalty_points(
    purchases: DataFrame,
    products: DataFrame,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
    rate: int = POINTS_PER_UNIT,
    multiplier: int = BONUS_MULTIPLIER,
) -> DataFrame:
    """customer_id, total_points: ``rate`` points per unit of price, times ``multiplier`` for bonus items.

    Members and non-members alike.
    """
    joined = _with_menu(purchases, products)
    bonus = loosely_in("product_name", bonus_products)
    points = _points(F.col("price"), bonus, rate, multiplier) * _count(joined)
    return joined.groupBy("customer_id").agg(F.sum(points).alias("total_points"))


def promo_points(
    purchases: DataFrame,
    products: DataFrame,
    memberships: DataFrame,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
    start: dt.date = PROMO_START,
    end: dt.date = PROMO_END,
    promo_days: int = PROMO_DAYS,
    rate: int = POINTS_PER_UNIT,
    multiplier: int = BONUS_MULTIPLIER,
) -> DataFrame:
    """customer_id, points of members for purchases dated ``start`` to ``end``.

    Points are doubled from the join day through the next ``promo_days - 1``
    days, or for a bonus item; both reasons together still only double.
    Purchases before joining earn the plain rate.
    """
    in_period = purchases.where(F.col("order_date").between(F.lit(start), F.lit(end)))
    pairs = _member_purchases(in_period, products, memberships)
    in_promo = F.col("order_date").between(
        F.col("join_date"), F.date_add(F.col("join_date"), promo_days - 1)
    )
    bonus = in_promo | loosely_in("product_name", bonus_products)
    points = _points(F.col("price"), bonus, rate, multiplier) * F.col(COUNT)
    return pairs.groupBy("customer_id").agg(F.sum(points).alias("points"))


def customer_summary(
    purchases: DataFrame,
    products: DataFrame,
    memberships: DataFrame,
    bonus_products: Sequence[str] = BONUS_PRODUCTS,
    rate: int = POINTS_PER_UNIT,
    multiplier: int = BONUS_MULTIPLIER,
) -> DataFrame:
    """One row per customer who bought anything: spend, visit days, points and membership.

    total_amount and total_points cover purchases of known products and are NULL
    without a priced one; customer_visits counts every purchase day.
    """
    menu = products.select("product_id", "product_name", "price")
    joined = purchases.join(menu, "product_id", "left")
    count = _count(joined)
    bonus = loosely_in("product_name", bonus_products)
    profile = joined.groupBy("customer_id").agg(
        F.sum(F.col("price").cast("bigint") * count).alias("total_amount"),
        F.count_distinct("order_date").alias("customer_visits"),
        F.sum(_points(F.col("price"), bonus, rate, multiplier) * count).alias("total_points"),
    )
    member_ids = memberships.select("customer_id").distinct().withColumn("_member", F.lit(True))
    return profile.join(member_ids, "customer_id", "left").select(
        "customer_id",
        "total_amount",
        "customer_visits",
        "total_points",
        F.coalesce(F.col("_member"), F.lit(False)).alias("is_member"),
    )


CASE_STUDY_COLUMNS = (
    "question int, customer_id string, product_name string, order_date date, "
    "measure string, value bigint"
)


def loyalty_case_study(
    purchases: DataFrame, products: DataFrame, memberships: DataFrame
) -> DataFrame:
    """The ten loyalty questions answered together, in one long table.

    Columns: question (1-10), customer_id, product_name, order_date, measure
    (the name of the number in ``value``, NULL for answers that are rows only)
    and value. Purchases are compacted once and every answer reads that form.
    """
    compact = compact_purchases(purchases)

    def shape(question: int, df: DataFrame, measures: Sequence[str] = ()) -> list[DataFrame]:
        base = {
            "question": F.lit(question),
            "customer_id": F.col("customer_id") if "customer_id" in df.columns else F.lit(None),
            "product_name": F.col("product_name") if "product_name" in df.columns else F.lit(None),
            "order_date": F.col("order_date") if "order_date" in df.columns else F.lit(None),
        }
        if not measures:
            return [df.select(*[c.alias(n) for n, c in base.items()], F.lit(None).alias("measure"), F.lit(None).alias("value"))]
        return [
            df.select(
                *[c.alias(n) for n, c in base.items()],
                F.lit(m).alias("measure"),
                F.col(m).cast("bigint").alias("value"),
            )
            for m in measures
        ]

    parts = [
        *shape(1, customer_spend(compact, products), ["total_amount"]),
        *shape(2, visit_days(compact), ["customer_visits"]),
        *shape(3, first_purchase(compact, products)),
        *shape(4, top_product(compact, products), ["orders"]),
        *shape(5, favorite_products(compact, products)),
        *shape(6, first_purchase_as_member(compact, products, memberships)),
        *shape(7, last_purchase_before_joining(compact, products, memberships)),
        *shape(8, spend_before_joining(compact, products, memberships), ["total_items", "amount_spent"]),
        *shape(9, loyalty_points(compact, products), ["total_points"]),
        *shape(10, promo_points(compact, products, memberships), ["points"]),
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select(
        F.col("question").cast("int"),
        F.col("customer_id").cast("string"),
        F.col("product_name").cast("string"),
        F.col("order_date").cast("date"),
        F.col("measure").cast("string"),
        F.col("value").cast("bigint"),
    )
