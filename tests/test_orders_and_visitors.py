"""Suggested next items and visitors of periods, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from trestle.plans.loyalty import jobs as loyalty
from trestle.plans.loyalty import next_item, visitors
from trestle.sources import read_table, schemas

D = dt.date


def test_next_item_falls_back_to_shorter_runs(spark):
    menu = spark.createDataFrame([(1, "tea", 1), (2, "cake", 1), (3, "soup", 1)], schemas.PRODUCTS)
    # "a" orders tea, cake, tea, cake, tea over three days; "b" orders soup; "c" tea, after an unknown item.
    lines = [(1, 1, "a", D(2021, 1, 1), 1), (1, 2, "a", D(2021, 1, 1), 2), (2, 1, "a", D(2021, 1, 2), 1), (2, 2, "a", D(2021, 1, 2), 2)]
    lines += [(3, 1, "a", D(2021, 1, 3), 1), (4, 1, "b", D(2021, 1, 3), 3), (5, 1, "c", D(2021, 1, 3), 9), (5, 2, "c", D(2021, 1, 3), 1)]
    lines += [(6, 1, None, D(2021, 1, 3), 3), lines[0], lines[5]]
    found = next_item.next_item(spark.createDataFrame(lines, schemas.ORDER_LINES), menu, 3, 2)
    rows = {row.customer_id: tuple(row)[1:] for row in found.collect()}
    # "cake, tea" was followed once only, tea twice, each time by cake.
    assert rows == {"a": (1, "cake", 1.0), "b": (0, "tea", pytest.approx(4 / 7)), "c": (1, "cake", 1.0)}
    assert next_item.next_item(spark.createDataFrame([], schemas.ORDER_LINES), menu).count() == 0


def test_suggestions_beat_the_usual_item_on_later_orders(spark):
    """Made-up customers who mostly order the same round of items."""
    names = ["tea", "cake", "soup", "rice"]
    menu = spark.createDataFrame([(i, name, 1) for i, name in enumerate(names)], schemas.PRODUCTS)
    day = D(2021, 1, 1)
    lines = [(100 * c + n, 1, f"c{c}", day + dt.timedelta(n), (c + n) % 4 if (c * n) % 7 else 0) for c in range(40) for n in range(12)]
    shown = [line for line in lines if line[3] < day + dt.timedelta(11)]
    hidden = {line[2]: names[line[4]] for line in lines if line[3] == day + dt.timedelta(11)}
    found = next_item.next_item(spark.createDataFrame(shown, schemas.ORDER_LINES), menu).collect()
    hits = sum(hidden[row.customer_id] == row.product_name for row in found)
    assert hits > 1.5 * max(list(hidden.values()).count(name) for name in names)


def test_visitors_of_any_period_are_close(spark, sf001):
    purchases = read_table(spark, sf001, "purchases")
    bought = {(row.order_date, row.customer_id) for row in purchases.where("order_date IS NOT NULL").distinct().collect()}
    days = visitors.daily_visitors(purchases).cache()
    found = visitors.visitors_of_month_spans(days).collect()
    assert len(found) == 24 * 25 / 2
    for row in found:
        exact = len({customer for day, customer in bought if row.period_start <= day <= row.period_end})
        assert abs(row.visitors - exact) <= max(0.05 * exact, 1), row
    first, last = D(2021, 3, 3), D(2021, 3, 9)
    exact = len({customer for day, customer in bought if first <= day <= last})
    assert visitors.visitors_between(days, first, last) == pytest.approx(exact, rel=0.05)
    assert visitors.visitors_between(days, D(1999, 1, 1), D(1999, 1, 2)) == 0


def test_months_without_purchases_count_none(spark):
    rows = [("a", D(2021, 1, 5), 1), ("a", D(2021, 4, 5), 1), ("b", D(2021, 4, 6), 1), ("b", None, 1)]
    days = visitors.daily_visitors(spark.createDataFrame(rows, schemas.PURCHASES))
    found = {(row.period_start.month, row.period_end.month): row.visitors for row in visitors.visitors_of_month_spans(days).collect()}
    assert found == {(1, 1): 1, (1, 2): 1, (1, 3): 1, (1, 4): 2, (2, 2): 0, (2, 3): 0, (2, 4): 2, (3, 3): 0, (3, 4): 2, (4, 4): 2}
    assert visitors.visitors_of_month_spans(days.limit(0)).count() == 0


def test_retention_by_hand(spark):
    joined = [("a", D(2021, 1, 20)), ("a", D(2021, 3, 1)), ("b", D(2021, 1, 2)), ("c", None)]
    bought = [("a", D(2021, 1, 19), 1), ("a", D(2021, 2, 1), 1), ("a", D(2021, 2, 2), 1), ("b", D(2021, 1, 2), 1), ("b", D(2021, 2, 9), 9), ("c", D(2021, 2, 9), 1)]
    found = loyalty.member_retention(spark.createDataFrame(bought, schemas.PURCHASES), spark.createDataFrame(joined, schemas.MEMBERSHIPS))
    assert sorted(map(tuple, found.collect())) == [(D(2021, 1, 1), 0, 2, 1, 0.5), (D(2021, 1, 1), 1, 2, 2, 1.0)]
