"""What a customer will most likely order next, by what others ordered after the same items.

Every place in every customer's sequence of items says what followed the one, two
and three items before it. A customer is answered by the longest run of latest items
that has been seen often enough, so rare runs fall back to shorter ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trestle.sources import new_target, write_new_table

CONTEXT_ITEMS, LEAST_FOLLOWERS = 3, 20


def _latest(items: Column, count: int) -> Column:
    """The last ``count`` items of an array, or all if there are fewer."""
    return F.slice(items, F.greatest(F.size(items) - count + 1, F.lit(1)), F.lit(count))


def ordered_items(order_lines: DataFrame, products: DataFrame, depth: int) -> tuple[DataFrame, DataFrame]:
    """Every item ordered with the ``depth`` items before it, and each customer's latest items.

    Lines that were sent twice count once. Sequences run by order_date, order_id,
    line_no and product_id across orders. They are put together from days, so that
    no task sorts more than one day of a customer.

    Columns: customer_id, product_name, before (array); customer_id, latest (array).
    """
    lines = order_lines.where("customer_id IS NOT NULL").distinct().join(products.select("product_id", "product_name"), "product_id")
    in_day = Window.partitionBy("customer_id", "order_date").orderBy("order_id", "line_no", "product_id")
    earlier = F.array_compact(F.array(*[F.lag("product_name", back).over(in_day) for back in range(depth, 0, -1)]))
    items = lines.select(
        "customer_id",
        "order_date",
        "product_name",
        earlier.alias("today"),
        F.lead("product_name").over(in_day).isNull().alias("ends_day"),
    )
    items = write_new_table(items, new_target(order_lines.sparkSession, "ordered-items"))
    # A day has at least one item, so the items before it lie in as many days before at most.
    by_day = Window.partitionBy("customer_id").orderBy("order_date")
    ends = items.where("ends_day").select(
        "customer_id", "order_date", _latest(F.array_append("today", F.col("product_name")), depth).alias("end")
    )
    nothing = F.array().cast("array<string>")
    past = F.concat(*[F.coalesce(F.lag("end", back).over(by_day), nothing) for back in range(depth, 0, -1)])
    days = ends.withColumn("past", _latest(past, depth))
    placed = items.join(days.select("customer_id", "order_date", "past"), ["customer_id", "order_date"]).select(
        "customer_id", "product_name", _latest(F.concat("past", "today"), depth).alias("before")
    )
    latest = days.groupBy("customer_id").agg(F.max_by(_latest(F.concat("past", "end"), depth), "order_date").alias("latest"))
    return placed, latest


def next_item(
    order_lines: DataFrame, products: DataFrame, depth: int = CONTEXT_ITEMS, least: int = LEAST_FOLLOWERS
) -> DataFrame:
    """The item that most often follows what each customer ordered last.

    The longest run of up to ``depth`` latest items with at least ``least`` followers
    decides, else the most ordered item of all. Of equally frequent followers the
    smallest name is taken. Guests without a customer_id are left out.

    Columns: customer_id, context_items (length of that run), product_name,
    probability (its share of the followers).
    """
    placed, latest = ordered_items(order_lines, products, depth)

    def runs(items: str) -> Column:
        """The runs of latest items, the empty one included, longest last."""
        return F.transform(F.sequence(F.lit(0), F.size(items)), lambda count: F.slice(items, F.size(items) - count + 1, count))

    followers = placed.select("product_name", F.explode(runs("before")).alias("run")).groupBy("run", "product_name").count()
    contexts = write_new_table(
        followers.groupBy("run")
        .agg(F.sum("count").alias("places"), F.min(F.struct(-F.col("count"), "product_name")).alias("best"))
        .where((F.col("places") >= least) | (F.size("run") == 0))
        .select("run", F.col("best.product_name").alias("product_name"), (-F.col("best.col1") / F.col("places")).alias("probability")),
        new_target(order_lines.sparkSession, "item-contexts"),
    )
    # All customers share the empty run, so it is not joined.
    usual = contexts.where(F.size("run") == 0).head()
    name, share = (usual["product_name"], usual["probability"]) if usual else (None, None)
    asked = latest.select("customer_id", F.explode(F.slice(runs("latest"), 2, depth)).alias("run"))
    answer = F.max(F.struct(F.size("run").alias("context_items"), "product_name", "probability")).alias("answer")
    known = asked.join(contexts, "run").groupBy("customer_id").agg(answer)
    return latest.select("customer_id").join(known, "customer_id", "left").select(
        "customer_id",
        F.coalesce("answer.context_items", F.lit(0)).alias("context_items"),
        F.coalesce("answer.product_name", F.lit(name)).alias("product_name"),
        F.coalesce("answer.probability", F.lit(share)).alias("probability"),
    )
