"""Jobs over reported days, land use and orders, on small rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trestle.plans.cleaning import jobs as cleaning
from trestle.plans.loyalty import jobs as loyalty
from trestle.plans.timeseries import jobs as series
from trestle.sources import schemas


def _reports(spark, rows):
    """Reports of one made-up location: id, hour of the report, day of January, total and new cases."""
    full = [
        (number, dt.datetime(2021, 2, 1, hour), "X", "Europe", "Town", dt.date(2021, 1, day), 100.0, total, new, None, None)
        for number, hour, day, total, new in rows
    ]
    return spark.createDataFrame(full, schemas.OUTCOME_REPORTS)


def test_latest_report_is_taken_whole(spark):
    reports = _reports(spark, [(9, 1, 1, "5", 5.0), (2, 3, 1, None, 7.0), (3, 3, 1, "8", None), (1, 2, 1, "6", 6.0)])
    rows = series.latest_reports(reports).collect()
    assert [(row.total_cases, row.new_cases) for row in rows] == [("8", None)]


def test_repeated_ids_and_days_without_a_place_or_date_have_one_latest_report(spark):
    """Of made-up reports with the same id and time, the one with the larger values counts."""
    reports = _reports(spark, [(1, 1, 1, "5", 9.0), (1, 1, 1, "6", 2.0), (1, 1, 1, None, 99.0)])
    unknown = reports.withColumns({"location": F.lit(None).cast("string"), "date": F.lit(None).cast("date")})
    found = series.latest_reports(reports.unionByName(unknown))
    assert found.columns == schemas.DAILY_OUTCOMES.names
    assert {(row.location, row.total_cases, row.new_cases) for row in found.collect()} == {("Town", "6", 2.0), (None, "6", 2.0)}


def test_average_is_over_reported_days(spark):
    reports = _reports(
        spark, [(1, 1, 1, None, 10.0), (2, 1, 1, None, 10.0), (3, 1, 3, None, None), (4, 1, 7, None, 20.0), (5, 1, 8, None, 1.0)]
    )
    rows = series.weekly_case_average(reports).orderBy("date").collect()
    assert [row.new_cases_avg for row in rows] == [10.0, 10.0, 15.0, 10.5]


def test_totals_are_compared_where_all_days_are_known(spark):
    reports = _reports(
        spark,
        [
            (1, 1, 1, "10", 10.0),
            (2, 1, 2, "", 2.0),
            (3, 1, 3, " 15", 2.0),
            (4, 1, 5, "20", 1.0),
            (5, 1, 6, "21", None),
            (6, 1, 7, "20", -1.0),
            (7, 1, 8, "30", 2.0),
        ],
    )
    rows = series.case_total_mismatches(reports).orderBy("date").collect()
    assert [(row.date.day, row.previous_date.day, row.reported_total, row.expected_total, row.difference) for row in rows] == [
        (3, 1, 15, 14.0, 1.0),
        (8, 7, 30, 22.0, 8.0),
    ]


def test_land_use_folds_case_and_blanks(spark):
    sales = spark.createDataFrame([("CHURCH",), ("church ",), ("CHURCH",), ("Duplex",)], "LandUse string")
    rows = [tuple(row) for row in cleaning.land_use_profile(sales).collect()]
    assert sorted(rows) == [("CHURCH", 3, 2), ("DUPLEX", 1, 1)]


def test_items_of_an_order_count_once(spark):
    lines = spark.createDataFrame([(1, 1), (1, 1), (1, 2), (2, 1), (3, 3), (4, 9)], "order_id bigint, product_id int")
    menu = spark.createDataFrame([(1, "tea"), (2, "cake"), (3, "soup")], "product_id int, product_name string")
    rows = {(row.product_name, row.other_product): row for row in loyalty.items_bought_together(lines, menu).collect()}
    assert rows.keys() == {("tea", "cake"), ("cake", "tea")}
    tea = rows["tea", "cake"]
    assert (tea.orders_together, tea.support, tea.confidence, tea.lift) == (1, 1 / 3, 1 / 2, 1.5)
