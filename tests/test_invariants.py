"""Properties that hold on the real tables: counts kept, partitions, idempotence,
totals that add up, order, accuracy of the sketches, and plan shapes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import duckdb_rows, normalized, spark_rows
from trestle.plans.cleaning import jobs as cleaning
from trestle.plans.loyalty import jobs as loyalty
from trestle.plans.loyalty import queries as loyalty_queries
from trestle.plans.timeseries import jobs as series
from trestle.plans.timeseries import queries as series_queries
from trestle.sources import read_table


def _order(row):
    return tuple((value is not None, value) for value in row)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=_order)


@pytest.fixture(scope="module")
def sales(spark, sf001):
    return read_table(spark, sf001, "property_sales")


@pytest.fixture(scope="module")
def prepared(sales):
    return cleaning.fill_from_peers(cleaning.standardize_sale_date(sales))


def test_fill_keeps_rows_and_fills_from_candidates(sales):
    filled = cleaning.fill_from_peers(sales)
    assert filled.count() == sales.count()
    before = {r.UniqueID: r.PropertyAddress for r in sales.select("UniqueID", "PropertyAddress").collect()}
    candidates = {
        (r.ParcelID, r.filled_value) for r in cleaning.fill_candidates(sales).collect()
    }
    for row in filled.select("UniqueID", "ParcelID", "PropertyAddress").collect():
        if before[row.UniqueID] is not None:
            assert row.PropertyAddress == before[row.UniqueID]
        elif row.PropertyAddress is not None:
            assert (row.ParcelID, row.PropertyAddress) in candidates


def test_steps_are_idempotent(sales):
    once = cleaning.standardize_sale_date(cleaning.recode_values(cleaning.fill_from_peers(sales)))
    twice = cleaning.standardize_sale_date(cleaning.recode_values(cleaning.fill_from_peers(once)))
    assert bag(once) == bag(twice)


def test_find_and_remove_partition_the_rows(prepared):
    found = {r.UniqueID for r in cleaning.find_duplicates(prepared).collect()}
    kept = {r.UniqueID for r in cleaning.remove_duplicates(prepared).collect()}
    assert found and not found & kept
    assert len(found) + len(kept) == prepared.count()
    again = {r.UniqueID for r in cleaning.remove_duplicates(cleaning.remove_duplicates(prepared)).collect()}
    assert again == kept


def test_duplicate_listing_is_sorted_by_address(prepared):
    addresses = [r.PropertyAddress for r in cleaning.find_duplicates(prepared).collect()]
    nulls = sum(a is None for a in addresses)
    assert all(a is None for a in addresses[:nulls])
    assert addresses[nulls:] == sorted(addresses[nulls:])


def test_ordered_outputs(spark, sf001):
    parcels = [r.ParcelID for r in cleaning.sorted_by_parcel(read_table(spark, sf001, "property_sales")).collect()]
    assert parcels == sorted(parcels)
    counts = [r.Count for r in cleaning.vacancy_counts(read_table(spark, sf001, "property_sales")).collect()]
    assert counts == sorted(counts)
    outcomes = read_table(spark, sf001, "daily_outcomes")
    for job in (series.location_rows, series.core_series, series.fatality_rate):
        keys = [(r.location, r.date) for r in job(outcomes).select("location", "date").collect()]
        assert keys == sorted(keys)
    dates = [r.date for r in series.daily_totals(outcomes).collect()]
    assert dates == sorted(dates)
    deaths = [r.total_death_count for r in series.peak_deaths_by_location(outcomes).collect()]
    present = [d for d in deaths if d is not None]
    assert present == sorted(present, reverse=True) and deaths[: len(present)] == present


def test_daily_and_continent_totals_add_up(spark, sf001):
    outcomes = read_table(spark, sf001, "daily_outcomes")
    (grand,) = series.grand_totals(outcomes).collect()
    daily = series.daily_totals(outcomes).agg(F.sum("total_cases"), F.sum("total_deaths")).collect()[0]
    assert (daily[0], daily[1]) == (grand.total_cases, grand.total_deaths)
    by_continent = series.continent_daily_totals(outcomes).groupBy("date").agg(
        F.sum("total_cases").alias("total_cases"), F.sum("total_deaths").alias("total_deaths")
    )
    assert bag(by_continent) == bag(series.daily_totals(outcomes).select("date", "total_cases", "total_deaths"))


def test_results_do_not_depend_on_partitioning(spark, sf001):
    purchases = read_table(spark, sf001, "purchases")
    products = read_table(spark, sf001, "products")
    memberships = read_table(spark, sf001, "memberships")
    spread = purchases.repartition(13)
    for job in (loyalty.first_purchase_as_member, loyalty.promo_points):
        assert bag(job(purchases, products, memberships)) == bag(job(spread, products, memberships))


def _within(estimate, exact, tolerance=0.05):
    return abs(estimate - exact) <= tolerance * max(exact, 1)


def test_approximate_counts_are_close(spark, sf001):
    purchases = read_table(spark, sf001, "purchases")
    products = read_table(spark, sf001, "products")
    exact = {r.customer_id: r.customer_visits for r in loyalty.visit_days(purchases).collect()}
    approx = {r.customer_id: r.customer_visits for r in loyalty.approx_visit_days(purchases).collect()}
    assert approx.keys() == exact.keys()
    close = sum(_within(approx[k], exact[k]) for k in exact)
    assert close >= 0.95 * len(exact)
    joined = purchases.join(products, "product_id")
    reach = {r.product_name: r.n for r in joined.groupBy("product_name").agg(F.count_distinct("customer_id").alias("n")).collect()}
    approx_reach = {r.product_name: r.customers for r in loyalty.approx_product_reach(purchases, products).collect()}
    assert approx_reach.keys() == reach.keys()
    assert sum(_within(approx_reach[k], reach[k]) for k in reach) >= 0.95 * len(reach)


def test_latest_restatement_is_one_row_per_day(spark, sf001):
    latest = series_queries.latest_restated_outcomes(spark, sf001)
    outcomes = read_table(spark, sf001, "daily_outcomes")
    assert latest.count() == outcomes.select("location", "date").distinct().count()
    assert latest.columns == outcomes.columns
    assert latest.exceptAll(outcomes).count() == 0


def test_loaders_quarantine_bad_text(spark, tmp_path):
    from trestle.plans.timeseries import loading
    from trestle.sources import DAILY_DOSES

    # Made-up dose rows, some with text that is not a count.
    rows = [("p", None, None), ("p", None, " 12 "), ("p", None, ""), ("p", None, "1.5"), ("p", None, "x9"),
            ("p", None, "99999999999999999999")]
    raw = spark.createDataFrame(rows, DAILY_DOSES)
    loaded = loading.load_counts(raw, ["new_vaccinations"], str(tmp_path / "doses"))
    assert sorted((r.new_vaccinations for r in loaded.table.collect()), key=lambda v: (v is not None, v)) == [None, None, 12]
    assert loaded.quarantine.count() == 3
    assert {r.reason for r in loaded.quarantine.collect()} == {"new_vaccinations is not a whole number"}


def _physical_plan(df, capsys, mode: str = "formatted") -> str:
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


def _bracket_groups(text: str) -> list[str]:
    groups, depth, start = [], 0, 0
    for i, ch in enumerate(text):
        if ch == "[":
            if depth == 0:
                start = i + 1
            depth += 1
        elif ch == "]":
            depth -= 1
            if depth == 0:
                groups.append(text[start:i])
    return groups


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window nodes of a simple plan whose partition list is missing or empty.

    A window prints as ``Window [exprs], [partition keys], [ordering]``; without
    partition keys the middle list is left out.
    """
    found = []
    for line in plan.splitlines():
        node = line.lstrip("+-: ")
        if node.startswith("Window ["):
            groups = _bracket_groups(node[len("Window "):])
            if len(groups) < 3 or not groups[1].strip():
                found.append(node)
    return found


# Queries whose call writes a table are left out; their plans are those of the
# jobs they write.
_WRITING = {
    "clean_property_sales", "clean_dedupe_property_sales", "staged_coverage",
    "load_daily_outcomes", "load_daily_doses", "loyalty_case_study",
}


def _read_only_queries():
    from trestle.plans.cleaning import queries as cleaning_queries

    found = []
    for module in (cleaning_queries, loyalty_queries, series_queries):
        for name in sorted(dir(module)):
            fn = getattr(module, name)
            if callable(fn) and getattr(fn, "__module__", "") == module.__name__ and not name.startswith("_"):
                if name not in _WRITING:
                    found.append(pytest.param(fn, id=name))
    return found


@pytest.mark.parametrize("query", _read_only_queries())
def test_plans_stay_native(spark, sf001, query, capsys):
    plan = _physical_plan(query(spark, sf001), capsys)
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert forbidden not in plan
    assert not _unpartitioned_windows(_physical_plan(query(spark, sf001), capsys, "simple"))


def test_unpartitioned_windows_are_detected(spark, capsys):
    from pyspark.sql import Window

    df = spark.range(5).withColumn("n", F.row_number().over(Window.orderBy("id")))
    assert _unpartitioned_windows(_physical_plan(df, capsys, "simple"))


def test_filters_and_columns_reach_the_scan(spark, sf001, capsys):
    plan = _physical_plan(series_queries.daily_totals(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(continent)]" in plan
    assert "ReadSchema: struct<continent:string,date:date,new_cases:double,new_deaths:double>" in plan


@pytest.mark.parametrize(
    "query",
    [
        loyalty_queries.first_purchase_as_member,
        loyalty_queries.last_purchase_before_joining,
        loyalty_queries.spend_before_joining,
        loyalty_queries.promo_points,
    ],
)
def test_member_jobs_join_compacted_purchases(spark, sf001, query, capsys):
    import re

    plan = _physical_plan(query(spark, sf001), capsys, "simple")
    compaction = re.compile(
        r"HashAggregate\(keys=\[customer_id#\d+, order_date#\d+, product_id#\d+\], "
        r"functions=\[((partial_)?count\(1\))?\]"
    )
    assert compaction.search(plan), "purchases are not compacted before the member join"


@pytest.mark.parametrize(
    "query",
    [series_queries.running_doses, series_queries.running_coverage, series_queries.latest_coverage_by_location],
)
def test_running_totals_window_over_daily_aggregates(spark, sf001, query, capsys):
    import re

    plan = _physical_plan(query(spark, sf001), capsys, "simple")
    per_day = re.compile(r"HashAggregate\(keys=\[location#\d+, date#\d+\], functions=\[(partial_)?count\(1\)")
    assert per_day.search(plan), "outcome rows are not reduced per (location, date) before the window"
    window_lines = [line for line in plan.splitlines() if line.lstrip("+-: ").startswith("Window [")]
    assert window_lines and all("location#" in line for line in window_lines)
