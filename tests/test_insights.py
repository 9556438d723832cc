"""Price index, nowcast, customer scores, member survival and the lasting view, on rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

import numpy as np
import pytest

from trestle.operators.ranks import share_thresholds
from trestle.plans.cleaning import jobs as cleaning
from trestle.plans.cleaning import price_index
from trestle.plans.loyalty import segments
from trestle.plans.timeseries import jobs as series
from trestle.plans.timeseries import lasting_view, nowcast, phases
from trestle.sources import new_target, schemas, write_new_table

D = dt.date


def _sales(spark, rows):
    """Sales given as id, parcel, day and price; every other column stays empty."""
    names = schemas.PROPERTY_SALES.fieldNames()
    full = []
    for number, parcel, day, price in rows:
        values = {"UniqueID": number, "ParcelID": parcel, "SaleDate": day and dt.datetime.combine(day, dt.time()), "SalePrice": price, "LegalReference": str(number)}
        full.append(tuple(values.get(name) for name in names))
    return spark.createDataFrame(full, schemas.PROPERTY_SALES)


def test_price_index_by_hand(spark):
    rows = [
        (1, "a", D(2010, 1, 1), 100.0), (2, "a", D(2010, 5, 1), 400.0), (3, "a", D(2012, 1, 1), 800.0),
        (4, "b", D(2012, 1, 1), 50.0), (5, "b", D(2013, 1, 1), 25.0),
        # Two years that only each other's sales are linked to, and sales that don't count.
        (6, "c", D(2015, 1, 1), 10.0), (7, "c", D(2016, 1, 1), 20.0),
        (8, "b", D(2012, 6, 1), 0.0), (9, "b", D(2012, 6, 1), None), (10, "b", D(2012, 6, 1), math.inf), (11, "b", None, 5.0),
    ]
    index = {row.sale_year: (row.pairs, row.price_index) for row in price_index.repeat_sales_index(_sales(spark, rows)).collect()}
    assert index == {
        2010: (1, 100.0), 2012: (1, pytest.approx(200.0)), 2013: (1, pytest.approx(100.0)), 2015: (0, None), 2016: (1, None)
    }
    assert price_index.repeat_sales_index(_sales(spark, rows[7:])).count() == 0


def test_price_index_fits_all_pairs_best(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice("abcdefgh"), D(rng.randrange(2000, 2006), rng.randrange(1, 13), 1), rng.uniform(10, 99)) for i in range(90)]
    index = price_index.repeat_sales_index(_sales(spark, rows)).collect()
    levels = {row.sale_year: math.log(row.price_index / 100) for row in index}
    by_parcel = {}
    for number, parcel, day, price in sorted(rows, key=lambda row: (row[2], row[0])):
        by_parcel.setdefault(parcel, []).append((day.year, math.log(price)))
    pairs = [(*a, *b) for own in by_parcel.values() for a, b in zip(own, own[1:])]
    assert sum(row.pairs for row in index) == len(pairs)

    def misfit(levels):
        return sum((later - earlier - levels[y] + levels[x]) ** 2 for x, earlier, y, later in pairs)

    for year in list(levels)[1:]:
        for step in (-1e-3, 1e-3):
            assert misfit(levels) < misfit({**levels, year: levels[year] + step})


def _reports(spark, rows):
    """Reports given as id, location, date, days until the report, and new cases."""
    full = [
        (number, dt.datetime.combine(day + dt.timedelta(delay), dt.time(9)), "X", place and "Europe", place or "Region", day, None, None, cases, None, None)
        for number, place, day, delay, cases in rows
    ]
    return spark.createDataFrame(full, schemas.OUTCOME_REPORTS)


def _plain_nowcast(rows):
    """The definition, one date and delay at a time."""
    rows = [row for row in rows if row[1]]
    end = max(day + dt.timedelta(delay) for _, _, day, delay, _ in rows)
    ages = {row[2]: (end - row[2]).days for row in rows}

    def known(date, d):
        latest = {}
        for number, place, day, delay, cases in rows:
            if day == date and delay <= d:
                latest[place] = max(latest.get(place, (-1,)), (delay, number, cases or 0.0))
        return sum(last[2] for last in latest.values())

    factors = [1.0]
    for d in range(1, max(row[3] for row in rows) + 1):
        old = [date for date, age in ages.items() if age >= d]
        base = sum(known(date, d - 1) for date in old)
        factors.append(sum(known(date, d) for date in old) / base if base else 1.0)
    return {date: (known(date, age), known(date, age) * math.prod(factors[age + 1 :])) for date, age in ages.items()}


@pytest.mark.parametrize("unit", [1.0, 0.1])
def test_nowcast_equals_its_definition(spark, unit):
    rng = random.Random(7)
    rows = [
        (i, rng.choice(["a", "b", None]), D(2021, 1, rng.randrange(1, 16)), rng.randrange(0, 5), rng.choice([None, unit * rng.randrange(-3, 40)]))
        for i in range(150)
    ]
    got = {row.date: (row.reported_cases, row.expected_cases) for row in nowcast.case_nowcast(_reports(spark, rows)).collect()}
    want = _plain_nowcast(rows)
    assert got.keys() == want.keys()
    for date, pair in want.items():
        assert got[date] == pytest.approx(pair, abs=1e-9)
    assert nowcast.case_nowcast(_reports(spark, rows).where("false")).count() == 0


def test_nowcast_is_nearer_than_the_first_reports(spark):
    """Made-up days of 100 cases, of which half are reported at once and the rest over three days."""
    days = [D(2021, 3, 1) + dt.timedelta(n) for n in range(20)]
    rows = [(4 * n + d, "a", day, d, cases) for n, day in enumerate(days) for d, cases in enumerate((50.0, 80.0, 90.0, 100.0))]
    early = nowcast.case_nowcast(_reports(spark, rows), dt.datetime(2021, 3, 20, 23)).orderBy("date").collect()
    assert [row.reported_cases for row in early[-3:]] == [90.0, 80.0, 50.0]
    assert [row.expected_cases for row in early] == [pytest.approx(100.0)] * 20


def test_thresholds_never_part_equal_values(spark):
    rng = random.Random(2)
    rows = [(min(rng.randrange(12), 5), rng.randrange(-9, 10**6), 1) for _ in range(333)]
    table = spark.createDataFrame(rows, "few long, many long, one long").repartition(5)
    found = share_thresholds(table, table.columns, 5)
    for at, name in enumerate(table.columns):
        values = [row[at] for row in rows]
        for value in values:
            below = sum(other < value for other in values)
            assert sum(value >= least for least in found[name]) == 5 * below // len(values)


def test_segments_by_hand(spark):
    bought = [("a", D(2021, 1, 1), 1), ("a", D(2021, 1, 1), 1), ("b", D(2021, 1, 2), 9), ("b", None, 1), ("c", None, 1), ("d", D(2021, 1, 2), None)]
    purchases = spark.createDataFrame(bought, schemas.PURCHASES)
    menu = spark.createDataFrame([(1, "tea", 3), (2, "cake", None)], schemas.PRODUCTS)
    rows = {row.customer_id: tuple(row)[3:] for row in segments.customer_segments(purchases, menu).collect()}
    assert rows == {"a": (6, 1, 1, 4), "b": (3, 2, 1, 2), "d": (0, 2, 1, 1)}


def test_survival_by_hand(spark):
    end = D(2021, 12, 31)
    bought = [
        ("gone early", D(2021, 1, 11)), ("gone early", D(2021, 1, 1)), ("gone too", D(2021, 1, 11)), ("stays", D(2021, 12, 1)),
        ("new", end), ("never after", D(2020, 5, 5)), ("guest", end), ("gone late", D(2021, 2, 10)),
    ]
    joined = [(name, D(2021, 1, 1)) for name in ("gone early", "gone too", "never after", "gone late")]
    joined += [("stays", D(2021, 11, 11)), ("stays", D(2021, 12, 30)), ("new", D(2021, 12, 11)), ("gone early", None), (None, end)]
    purchases = spark.createDataFrame([(*row, 1) for row in bought + bought[:2]], schemas.PURCHASES)
    found = segments.member_survival(purchases, spark.createDataFrame(joined + joined[:1], schemas.MEMBERSHIPS))
    assert [tuple(row) for row in found.orderBy("days_since_joining").collect()] == [
        (10, 5, 2, 0, pytest.approx(3 / 5)), (20, 3, 0, 2, pytest.approx(3 / 5)), (40, 1, 1, 0, 0.0)
    ]
    assert segments.member_survival(purchases.where("false"), spark.createDataFrame(joined, schemas.MEMBERSHIPS)).count() == 0


def test_lasting_view_is_read_by_another_session_and_sees_new_rows(spark):
    root = new_target(spark, "view-tables")
    day = D(2021, 1, 1)
    outcomes = [("X", "Europe", "Town", day, 9.0, None, None, None, None), ("X", None, "Region", day, 9.0, None, None, None, None)]
    write_new_table(spark.createDataFrame(outcomes, schemas.DAILY_OUTCOMES), f"{root}/daily_outcomes.parquet")
    doses = [("Town", day, " 5 "), ("Town", day, ""), ("Region", day, "7")]
    write_new_table(spark.createDataFrame(doses, schemas.DAILY_DOSES), f"{root}/daily_doses.parquet")
    spark.sql("CREATE OR REPLACE VIEW dose_dashboard AS SELECT 1 AS older")
    lasting_view.store_coverage_view(spark, root, "dose_dashboard")
    assert "dose_dashboard" in [table.name for table in spark.newSession().catalog.listTables() if not table.isTemporary]

    def read():
        return sorted((row.date.day, row.new_vaccinations, row.rolling_people_vaccinated) for row in spark.newSession().table("dose_dashboard").collect())

    assert read() == [(1, "", 5), (1, " 5 ", 5)]
    later = [("X", "Europe", "Town", D(2021, 1, 2), 9.0, None, None, None, None)]
    spark.createDataFrame(later, schemas.DAILY_OUTCOMES).write.mode("append").parquet(f"{root}/daily_outcomes.parquet")
    spark.createDataFrame([("Town", D(2021, 1, 2), "2")], schemas.DAILY_DOSES).write.mode("append").parquet(f"{root}/daily_doses.parquet")
    assert read() == [(1, "", 5), (1, " 5 ", 5), (2, "2", 7)]


def test_lasting_view_equals_running_doses(spark, odd):
    from tests.compare import normalized, spark_rows
    from trestle.sources import read_table

    lasting_view.store_coverage_view(spark, odd)
    tables = [read_table(spark, odd, name) for name in ("daily_outcomes", "daily_doses")]
    view = spark.newSession().table(lasting_view.LASTING_VIEW)
    direct = series.running_doses(*tables, ordered=False)
    assert view.schema.simpleString() == direct.schema.simpleString()
    assert normalized(spark_rows(view)) == normalized(spark_rows(direct))


def test_repeated_records_do_not_count_as_resales(spark):
    sales = _sales(spark, [(1, "a", D(2010, 1, 1), 100.0), (2, "a", D(2010, 1, 1), 100.0), (3, "a", D(2011, 1, 1), 100.0)])
    same = sales.withColumn("LegalReference", sales["ParcelID"])
    assert cleaning.remove_duplicates(same).count() == 2
    assert [row.pairs for row in price_index.repeat_sales_index(same).orderBy("sale_year").collect()] == [0, 1]


def test_phases_equal_an_exhaustive_search():
    rng = np.random.default_rng(4)

    def misfit(days, values):
        return float(((values - np.polyval(np.polyfit(days, values, 1), days)) ** 2).sum())

    for n in (1, 3, 5, 9, 13, 13, 13):
        days = np.cumsum(rng.integers(1, 4, n)).astype(float)
        values = np.where(np.arange(n) < n // 2, days, 20 - days) + rng.normal(0, 1, n)

        def total(starts):
            return sum(misfit(days[a:b], values[a:b]) + 2 for a, b in zip(starts, [*starts[1:], n]))

        ways, done = [[0]], []
        while ways:
            way = ways.pop()
            done.append(way)
            ways.extend([*way, at] for at in range(way[-1] + 3, n - 2))
        cuts = phases.best_cuts(days, values, 3, 2.0)
        if n < 3:
            assert cuts == [0]
        else:
            assert total(cuts) <= min(map(total, done)) + 1e-9


def test_phases_of_growth_and_decline(spark):
    """Made-up cases that double every day for 15 days and then halve; some days don't count."""
    rows = [(n, "a", D(2021, 1, 1) + dt.timedelta(n), 0, 2.0 ** min(n, 30 - n) * 50 - 1) for n in range(31)]
    rows += [(90, "a", D(2021, 3, 1), 0, None), (91, "a", D(2021, 3, 2), 0, -4.0), (92, "b", D(2021, 1, 1), 0, 3.0), (93, None, D(2021, 1, 1), 0, 3.0)]
    found = [tuple(row) for row in phases.outbreak_phases(_reports(spark, rows)).orderBy("location", "phase_start").collect()]
    assert [row[0] for row in found] == ["a", "a", "b"]
    assert [row[4] for row in found[:2]] == [pytest.approx(math.log(2), rel=0.02), pytest.approx(-math.log(2), rel=0.02)]
    assert sum(row[3] for row in found[:2]) == 31 and found[2][1:] == (D(2021, 1, 1), D(2021, 1, 1), 1, None)


def test_phases_shuffle_no_column_twice_or_without_need(spark):
    found = phases.outbreak_phases(_reports(spark, [(1, "a", D(2021, 1, 1), 0, 3.0)]))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    latest = re.search(r"max\((struct|named_struct)\((.*?)\)\)", plan).group(2)
    assert "new_cases" in latest
    assert not re.search("deaths|location|date,", latest)


def test_fatality_by_coverage_by_hand(spark):
    outcomes = [("X", "Europe", place, D(2021, 1, day), people, None, cases, None, deaths) for place, day, people, cases, deaths in (
        ("Town", 1, 100.0, 50.0, 5.0), ("Town", 2, 100.0, 10.0, 0.0), ("Town", 3, 100.0, None, 1.0), ("City", 2, 0.0, 9.0, 9.0), ("Port", 1, 10.0, 5.0, 1.0)
    )]
    doses = [("Town", D(2021, 1, 2), "10"), ("Town", D(2021, 1, 2), "10"), ("Town", D(2021, 1, 3), " 9"), ("Town", D(2021, 1, 3), "")]
    found = series.fatality_by_coverage(spark.createDataFrame(outcomes, schemas.DAILY_OUTCOMES), spark.createDataFrame(doses, schemas.DAILY_DOSES))
    assert sorted(map(tuple, found.collect())) == [(0, 2, 55.0, 6.0, pytest.approx(600 / 55)), (10, 2, 10.0, 1.0, 10.0)]


def test_owner_addresses_are_filled_for_the_same_owner(spark):
    rows = [(1, "p", "ANN", None), (2, "p", "ANN", "B ST"), (3, "p", "ANN", "A ST"), (4, "p", "BOB", None), (5, "q", "ANN", None), (6, "p", None, None)]
    sales = spark.createDataFrame(rows, "UniqueID long, ParcelID string, OwnerName string, OwnerAddress string")
    filled = cleaning.fill_from_peers(sales, ["ParcelID", "OwnerName"], "OwnerAddress").collect()
    assert {row.UniqueID: row.OwnerAddress for row in filled} == {1: "A ST", 2: "B ST", 3: "A ST", 4: None, 5: None, 6: None}
