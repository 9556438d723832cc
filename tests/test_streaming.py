"""Streams fed file by file, restarted from their checkpoints, against the batch jobs.

All rows are made up for the tests. Later files carry late rows for earlier
dates, repeated rows, and a smaller UniqueID for an already kept sale.
"""

from __future__ import annotations

import datetime as dt

import pytest

from trestle.plans.cleaning import jobs as cleaning
from trestle.plans.loyalty import jobs as loyalty
from trestle.plans.timeseries import jobs as series
from trestle.sources import (
    DAILY_DOSES,
    DAILY_OUTCOMES,
    PRODUCTS,
    PROPERTY_SALES,
    PURCHASES,
    new_target,
)
from trestle.streaming import streams
from trestle.streaming.upsert import CleanSalesTarget

D = dt.date


def _order(row):
    return tuple((value is not None, value) for value in row)


def same(a, b):
    left = sorted((tuple(r) for r in a.collect()), key=_order)
    right = sorted((tuple(r) for r in b.collect()), key=_order)
    assert left == right


def drop_file(spark, folder, index, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/part{index:03d}")


@pytest.fixture
def place(spark):
    base = new_target(spark, "stream-test")
    return f"{base}/in", f"{base}/out", f"{base}/checkpoint"


def test_customer_spend_stream_resumes_after_restart(spark, place):
    folder, target, checkpoint = place
    products = spark.createDataFrame([(1, "tea", 4), (2, "cake", None), (3, "soup", 9)], PRODUCTS)
    batches = [
        [("a", D(2021, 1, 1), 1), ("a", D(2021, 1, 1), 1), ("b", D(2021, 1, 2), 2)],
        [("c", D(2021, 1, 3), 99), ("b", D(2021, 1, 3), 3), ("a ", D(2021, 1, 4), 3)],
    ]
    for i, rows in enumerate(batches):
        drop_file(spark, folder, i, rows, PURCHASES)
    source = streams.FileSource(f"{folder}/*", "*.parquet", max_files_per_trigger=1)
    streams.stream_customer_spend(spark, source, products, target, checkpoint).result()
    late = [("b", D(2020, 12, 1), 1), (None, D(2021, 1, 1), 3)]
    drop_file(spark, folder, 2, late, PURCHASES)
    job = streams.stream_customer_spend(spark, source, products, target, checkpoint)
    everything = spark.createDataFrame([r for rows in batches for r in rows] + late, PURCHASES)
    same(job.result(), loyalty.customer_spend(everything, products))


def _outcome(location, day, cases, deaths, continent="North"):
    return ("X", continent, location, day, 100.0, None, cases, None, deaths)


def test_compacting_stream_gives_the_same_totals(spark, place):
    folder, target, checkpoint = place
    products = spark.createDataFrame([(1, "tea", 4), (2, "cake", 7)], PRODUCTS)
    batches = [
        [("a", D(2021, 1, 1), 1), ("b", D(2021, 1, 2), 2)],
        [("a", D(2021, 1, 3), 2)],
        [("c", D(2021, 1, 4), 1), ("b", D(2021, 1, 1), 1)],
    ]
    for i, rows in enumerate(batches[:2]):
        drop_file(spark, folder, i, rows, PURCHASES)
    source = streams.FileSource(f"{folder}/*", "*.parquet", max_files_per_trigger=1)
    streams.stream_customer_spend(spark, source, products, target, checkpoint, compact_every=1).result()
    drop_file(spark, folder, 2, batches[2], PURCHASES)
    job = streams.stream_customer_spend(spark, source, products, target, checkpoint, compact_every=2)
    everything = spark.createDataFrame([r for rows in batches for r in rows], PURCHASES)
    same(job.result(), loyalty.customer_spend(everything, products))


def test_daily_totals_stream_takes_late_rows(spark, place):
    folder, target, checkpoint = place
    batches = [
        [_outcome("p", D(2021, 3, 1), 10.0, 1.0), _outcome("q", D(2021, 3, 2), 5.0, 0.0)],
        [_outcome("p", D(2021, 3, 3), 0.0, 0.0), _outcome("r", D(2021, 3, 1), 4.0, None, None)],
        [_outcome("q", D(2021, 3, 1), -2.0, 1.0), _outcome("p", D(2021, 3, 1), 10.0, 1.0)],
    ]
    for i, rows in enumerate(batches):
        drop_file(spark, folder, i, rows, DAILY_OUTCOMES)
    source = streams.FileSource(f"{folder}/*", "*.parquet", max_files_per_trigger=1)
    result = streams.stream_daily_totals(spark, source, target, checkpoint).result()
    everything = spark.createDataFrame([r for rows in batches for r in rows], DAILY_OUTCOMES)
    same(result, series.daily_totals(everything))


def test_running_doses_stream_revises_later_totals(spark, place):
    folder, target, checkpoint = place
    outcomes_dir, doses_dir = f"{folder}/outcomes", f"{folder}/doses"
    outcome_batches = [
        [_outcome("p", D(2021, 3, d), 1.0, 0.0) for d in (1, 2, 3)],
        [_outcome("q", D(2021, 3, 1), 1.0, 0.0), _outcome("p", D(2021, 3, 2), 1.0, 0.0)],
    ]
    dose_batches = [
        [("p", D(2021, 3, 2), "5"), ("p", D(2021, 3, 3), " 7 "), ("q", D(2021, 3, 1), "")],
        [("p", D(2021, 3, 1), "3000000000"), ("q", D(2021, 3, 1), "2")],
    ]
    for i, rows in enumerate(outcome_batches):
        drop_file(spark, outcomes_dir, i, rows, DAILY_OUTCOMES)
    for i, rows in enumerate(dose_batches):
        drop_file(spark, doses_dir, i, rows, DAILY_DOSES)
    job = streams.stream_running_doses(
        spark,
        streams.FileSource(f"{outcomes_dir}/*", max_files_per_trigger=1),
        streams.FileSource(f"{doses_dir}/*", max_files_per_trigger=1),
        target,
        checkpoint,
    )
    outcomes = spark.createDataFrame([r for rows in outcome_batches for r in rows], DAILY_OUTCOMES)
    doses = spark.createDataFrame([r for rows in dose_batches for r in rows], DAILY_DOSES)
    same(job.result(), series.running_doses(outcomes, doses, ordered=False))


def _sale(uid, parcel, address, when, price=100.0, ref="R1"):
    return (uid, parcel, "HOUSE", address, when, price, ref, "No", "OWNER", "1 ELM ST, TOWN, ST",
            1.0, "D", 1.0, 1.0, 2.0, 1990, 3, 2, 0)


def test_sale_dedupe_stream_keeps_the_smallest_id(spark, place):
    folder, target, checkpoint = place
    noon = dt.datetime(2020, 5, 1, 12, 0)
    midnight = dt.datetime(2020, 5, 1)
    batches = [
        [_sale(20, "P1", "1 A ST, X", midnight), _sale(30, "P2", None, midnight)],
        [_sale(10, "P1", "1 A ST, X", noon), _sale(31, "P2", None, noon), _sale(40, "P3", "B", midnight)],
    ]
    for i, rows in enumerate(batches):
        drop_file(spark, folder, i, rows, PROPERTY_SALES)
    source = streams.FileSource(f"{folder}/*", max_files_per_trigger=1)
    result = streams.stream_sale_dedupe(spark, source, target, checkpoint).result()
    assert sorted(r.UniqueID for r in result.collect()) == [10, 30, 40]
    assert result.columns == PROPERTY_SALES.names


def test_incremental_clean_equals_a_full_clean(spark):
    target = CleanSalesTarget(spark, new_target(spark, "incremental-clean"))
    day = dt.datetime(2020, 1, 1)
    first = [_sale(1, "P1", None, day), _sale(2, "P2", "2 B ST, Y", day), _sale(3, "P3", None, day)]
    second = [_sale(4, "P1", "1 A ST, X", day), _sale(3, "P2", None, day, ref="R9")]
    third = [_sale(5, "P3", "3 C ST, Z", day)]
    batches = [first, second, third]
    for i, rows in enumerate(batches, start=1):
        assert target.merge(spark.createDataFrame(rows, PROPERTY_SALES), i)
    assert not target.merge(spark.createDataFrame(second, PROPERTY_SALES), 2)
    latest = {}
    for rows in batches:
        for row in rows:
            latest[row[0]] = row
    expected = cleaning.clean_property_sales(spark.createDataFrame(list(latest.values()), PROPERTY_SALES))
    same(target.read(), expected)
    filled = {r.UniqueID: r.PropertySplitAddress for r in target.read().collect()}
    assert filled[1] == "1 A ST"
    assert filled[3] == "2 B ST"


def test_a_batch_rewrites_only_the_rows_it_changes(spark):
    target = CleanSalesTarget(spark, new_target(spark, "changed-rows"))
    day = dt.datetime(2020, 1, 1)
    first = [_sale(i, "P1", "2 A ST, X", day) for i in range(20)]
    # One id comes twice, once without an address; both rows stay.
    first += [_sale(20, "P1", None, day), _sale(20, "P1", "3 A ST, X", day), _sale(21, "P2", None, day)]
    second = [_sale(30, "P1", "1 A ST, X", day), _sale(31, None, None, day), _sale(None, "P1", None, day)]
    target.merge(spark.createDataFrame(first, PROPERTY_SALES), 1)
    target.merge(spark.createDataFrame(second, PROPERTY_SALES), 2)
    same(target.read(), cleaning.clean_property_sales(spark.createDataFrame(first + second, PROPERTY_SALES)))
    written = spark.read.parquet(f"{target.path}/cleaned/rows/version=2")
    assert sorted(r.UniqueID or 0 for r in written.collect()) == [0, 20, 20, 30, 31]


def test_streams_read_tables_stored_as_folders(spark, sf001):
    from trestle.plans.loyalty import queries as loyalty_queries
    from trestle.streaming import queries as stream_queries

    root = new_target(spark, "folder-tables")
    for name in ("purchases", "products"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    same(stream_queries.streaming_customer_spend(spark, root), loyalty_queries.customer_spend(spark, root))


def test_late_visits_lengthen_and_join_streaks(spark, place):
    folder, target, checkpoint = place
    batches = [
        [("a", D(2021, 1, 1), 1), ("a", D(2021, 1, 1), 2), ("a", D(2021, 1, 15), 1), ("b", None, 1), ("b ", D(2021, 1, 1), 1)],
        [("a", D(2021, 3, 1), 9), ("a", D(2021, 1, 15), 1), ("c", D(2021, 1, 8), None)],
    ]
    for i, rows in enumerate(batches):
        drop_file(spark, folder, i, rows, PURCHASES)
    source = streams.FileSource(f"{folder}/*", "*.parquet", max_files_per_trigger=1)
    before = streams.stream_visit_streaks(spark, source, target, checkpoint).result()
    alone = [("a", D(2021, 1, 1), D(2021, 1, 1), 1), ("a", D(2021, 1, 15), D(2021, 1, 15), 1), ("a", D(2021, 3, 1), D(2021, 3, 1), 1)]
    others = [("b ", D(2021, 1, 1), D(2021, 1, 1), 1), ("c", D(2021, 1, 8), D(2021, 1, 8), 1)]
    assert sorted(map(tuple, before.collect())) == alone + others
    # Seven days after the first visit and seven before the second: one streak of three days.
    drop_file(spark, folder, 2, [("a", D(2021, 1, 8), 1), ("a", D(2021, 1, 8), 1)], PURCHASES)
    after = streams.stream_visit_streaks(spark, source, target, checkpoint).result()
    assert sorted(map(tuple, after.collect())) == [("a", D(2021, 1, 1), D(2021, 1, 15), 3), alone[2], *others]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_visit_streaks_match_sql(spark, request, scale):
    from tests.compare import assert_same_rows
    from trestle.plans import sql_statement
    from trestle.streaming import queries as stream_queries

    root = request.getfixturevalue(scale)
    assert_same_rows(stream_queries.visit_streaks(spark, root), root, sql_statement("trestle.streaming", "visit_streaks"))
