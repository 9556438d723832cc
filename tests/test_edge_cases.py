"""Small tables built here, with results worked out by hand.

All rows are made up for the tests. They cover ties, identical rows, unknown
products, edges of the promotion week, text counts, zero divisors, sums past
32 bits, region rows, missing and conflicting addresses, and odd address shapes.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trestle.plans.cleaning import jobs as cleaning
from trestle.plans.loyalty import jobs as loyalty
from trestle.plans.timeseries import jobs as series
from trestle.sources import DAILY_DOSES, DAILY_OUTCOMES, MEMBERSHIPS, PRODUCTS, PROPERTY_SALES, PURCHASES

D = dt.date


def _order(row):
    return tuple((value is not None, value) for value in row)


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)


@pytest.fixture(scope="module")
def shop(spark):
    products = spark.createDataFrame([(1, "tea", 4), (2, "cake", 7), (3, "soup", 9)], PRODUCTS)
    members = spark.createDataFrame(
        [("u1", D(2021, 1, 10)), ("u2", D(2021, 1, 28)), ("u4", D(2021, 1, 5))], MEMBERSHIPS
    )
    purchases = spark.createDataFrame(
        [
            ("u1", D(2021, 1, 2), 1),
            ("u1", D(2021, 1, 2), 2),
            ("u1", D(2021, 1, 10), 2),
            ("u1", D(2021, 1, 16), 1),
            ("u1", D(2021, 1, 16), 3),
            ("u1", D(2021, 1, 17), 3),
            ("u2", D(2021, 1, 27), 3),
            ("u2", D(2021, 1, 27), 3),
            ("u2", D(2021, 1, 31), 2),
            ("u2", D(2021, 2, 1), 3),
            ("u3", D(2021, 1, 3), 1),
            ("u3", D(2021, 1, 4), 99),
        ],
        PURCHASES,
    )
    return purchases, products, members


def test_customer_spend(shop):
    s, p, _ = shop
    assert rows(loyalty.customer_spend(s, p), "customer_id", "total_amount") == [
        ("u1", 40), ("u2", 34), ("u3", 4)
    ]


def test_visit_days_counts_unknown_products(shop):
    s, _, _ = shop
    assert rows(loyalty.visit_days(s), "customer_id", "customer_visits") == [
        ("u1", 4), ("u2", 3), ("u3", 2)
    ]


def test_first_purchase_breaks_ties_by_name(shop):
    s, p, _ = shop
    assert rows(loyalty.first_purchase(s, p), "customer_id", "order_date", "product_name") == [
        ("u1", D(2021, 1, 2), "cake"), ("u2", D(2021, 1, 27), "soup"), ("u3", D(2021, 1, 3), "tea")
    ]


def test_top_product(shop):
    s, p, _ = shop
    assert rows(loyalty.top_product(s, p), "product_name", "orders") == [("soup", 5)]


def test_favorite_products_keep_ties(shop):
    s, p, _ = shop
    assert rows(loyalty.favorite_products(s, p), "customer_id", "product_name") == [
        ("u1", "cake"), ("u1", "soup"), ("u1", "tea"), ("u2", "soup"), ("u3", "tea")
    ]


def test_first_purchase_as_member(shop):
    assert rows(loyalty.first_purchase_as_member(*shop), "customer_id", "product_name") == [
        ("u1", "cake"), ("u2", "cake")
    ]


def test_last_purchase_before_joining_keeps_repeats(shop):
    assert rows(loyalty.last_purchase_before_joining(*shop), "customer_id", "product_name") == [
        ("u1", "cake"), ("u1", "tea"), ("u2", "soup"), ("u2", "soup")
    ]


def test_spend_before_joining(shop):
    result = loyalty.spend_before_joining(*shop)
    assert rows(result, "customer_id", "total_items", "amount_spent") == [("u1", 2, 11), ("u2", 2, 18)]


def test_loyalty_points_with_bonus_item(shop):
    s, p, _ = shop
    result = loyalty.loyalty_points(s, p, bonus_products=["tea"])
    assert rows(result, "customer_id", "total_points") == [("u1", 480), ("u2", 340), ("u3", 80)]


def test_promo_points_do_not_stack(shop):
    result = loyalty.promo_points(*shop, bonus_products=["tea"])
    assert rows(result, "customer_id", "points") == [("u1", 640), ("u2", 320)]


def test_customer_summary(shop):
    result = loyalty.customer_summary(*shop, bonus_products=["tea"])
    assert rows(result, "customer_id", "total_amount", "customer_visits", "total_points", "is_member") == [
        ("u1", 40, 4, 480, True), ("u2", 34, 3, 340, True), ("u3", 4, 2, 80, False)
    ]


def test_case_study_holds_every_answer(shop):
    result = loyalty.loyalty_case_study(*shop)
    assert sorted({r.question for r in result.collect()}) == list(range(1, 11))
    q1 = result.where("question = 1")
    assert rows(q1, "customer_id", "value") == [("u1", 40), ("u2", 34), ("u3", 4)]


def test_compacted_purchases_give_the_same_answers(shop):
    s, p, m = shop
    compact = loyalty.compact_purchases(s)
    assert rows(loyalty.customer_spend(compact, p), "customer_id", "total_amount") == rows(
        loyalty.customer_spend(s, p), "customer_id", "total_amount"
    )
    assert rows(loyalty.favorite_products(compact, p), "customer_id", "product_name") == rows(
        loyalty.favorite_products(s, p), "customer_id", "product_name"
    )


@pytest.fixture(scope="module")
def daily(spark):
    outcomes = spark.createDataFrame(
        [
            ("ALD", "North", "Alder", D(2021, 3, 1), 1600.0, None, 0.0, None, 0.0),
            ("ALD", "North", "Alder", D(2021, 3, 2), 1600.0, "900", 900.0, "9", 9.0),
            ("ALD", "North", "Alder", D(2021, 3, 3), 1600.0, " 1000", 100.0, "25", 16.0),
            ("BIR", "North", "Birch", D(2021, 3, 2), 400.0, "100", 100.0, "1", 1.0),
            ("ALL", None, "World", D(2021, 3, 2), 2000.0, "1000", 1000.0, "10", 10.0),
        ],
        DAILY_OUTCOMES,
    )
    doses = spark.createDataFrame(
        [
            ("Alder", D(2021, 3, 1), None),
            ("Alder", D(2021, 3, 2), "2000000000"),
            ("Alder", D(2021, 3, 3), "2000000000"),
            ("World", D(2021, 3, 2), "500"),
        ],
        DAILY_DOSES,
    )
    return outcomes, doses


def test_fatality_rate_for_pattern(daily):
    o, _ = daily
    result = series.fatality_rate_for(o, "%alder%")
    assert [r.death_percentage for r in result.collect()] == [None, 1.0, 2.5]


def test_labels(daily):
    o, _ = daily
    assert [r.death_percentage for r in series.fatality_rate_label(o, "%ALDER%").collect()] == [
        "0.00%", "1.00%", "2.50%"
    ]
    assert [r.percent_population_infected for r in series.infection_rate_label(o, "%alder%").collect()] == [
        "0.00%", "56.25%", "62.50%"
    ]


def test_peak_infection_compares_numbers(daily):
    o, _ = daily
    result = series.peak_infection_rate(o)
    assert rows(result, "location", "population", "highest_infection_count", "percent_population_infected") == [
        ("Alder", 1600.0, 1000, 62.5)
    ]


def test_peak_deaths(daily):
    o, _ = daily
    assert rows(series.peak_deaths_by_location(o), "location", "total_death_count") == [
        ("Alder", 25), ("Birch", 1)
    ]
    assert rows(series.peak_deaths_by_continent(o), "continent", "total_death_count") == [("North", 25)]


def test_daily_and_grand_totals(daily):
    o, _ = daily
    assert [tuple(r) for r in series.daily_totals(o).collect()] == [
        (D(2021, 3, 1), 0.0, 0.0, None),
        (D(2021, 3, 2), 1000.0, 10.0, 1.0),
        (D(2021, 3, 3), 100.0, 16.0, 16.0),
    ]
    south = F.when(F.col("location") == "Birch", "South").otherwise(F.col("continent"))
    assert {tuple(r) for r in series.continent_daily_totals(o.withColumn("continent", south)).collect()} == {
        ("North", D(2021, 3, 1), 0.0, 0.0, None),
        ("North", D(2021, 3, 2), 900.0, 9.0, 1.0),
        ("North", D(2021, 3, 3), 100.0, 16.0, 16.0),
        ("South", D(2021, 3, 2), 100.0, 1.0, 1.0),
    }
    (grand,) = series.grand_totals(o).collect()
    assert (grand.total_cases, grand.total_deaths) == (1100.0, 26.0)
    assert grand.death_percentage == pytest.approx(2.3636, abs=1e-4)


def test_grand_totals_of_nothing_is_one_row(daily):
    o, _ = daily
    assert [tuple(r) for r in series.grand_totals(o.where("false")).collect()] == [(None, None, None)]


def test_running_doses_pass_32_bits(daily):
    result = series.running_doses(*daily)
    assert [(r.location, r.rolling_people_vaccinated) for r in result.collect()] == [
        ("Alder", None), ("Alder", 2000000000), ("Alder", 4000000000)
    ]
    coverage = series.running_coverage(*daily)
    assert rows(coverage, "date", "percent_vaccinated") == [
        (D(2021, 3, 1), None), (D(2021, 3, 2), 125000000.0), (D(2021, 3, 3), 250000000.0)
    ]


def test_staged_coverage_keeps_regions(spark, daily):
    result = series.staged_coverage(*daily, name="staged_for_test")
    got = rows(result, "location", "percent_vaccinated")
    assert ("World", 25.0) in got and len(got) == 4
    assert dict(result.dtypes)["date"] == "timestamp_ntz"
    assert dict(result.dtypes)["rolling_people_vaccinated"] == "decimal(18,0)"
    assert spark.table("staged_for_test").count() == 4


def test_coverage_view_reads_back(spark, daily):
    result = series.coverage_view(*daily, name="coverage_for_test")
    assert "percent_vaccinated" not in result.columns
    assert spark.table("coverage_for_test").count() == 3


def test_latest_coverage_and_summary(daily):
    latest = series.latest_coverage_by_location(*daily)
    assert rows(latest, "location", "date", "rolling_people_vaccinated", "percent_vaccinated") == [
        ("Alder", D(2021, 3, 3), 4000000000, 250000000.0)
    ]
    summary = series.location_summary(*daily)
    assert rows(summary, "location", "highest_infection_count", "total_death_count", "latest_percent_vaccinated") == [
        ("Alder", 1000, 25, 250000000.0), ("Birch", 100, 1, None)
    ]


@pytest.fixture(scope="module")
def sales(spark):
    def ts(y, m, d, h=0, mi=0):
        return dt.datetime(y, m, d, h, mi)

    base = [
        (1, "P1", "5 OAK ST, LYNN", ts(2020, 5, 1), 100.0, "A", "Y", "5 OAK ST, LYNN, MA"),
        (2, "P1", None, ts(2020, 5, 1, 9, 30), 100.0, "A", "n", "5 N. OAK ST, LYNN, MA"),
        (3, "P1", "7 OAK ST, APT 2, LYNN", ts(2021, 2, 3), 150.0, "B", "Yes", "5 N. OAK ST., LYNN, MA"),
        (4, "P2", None, ts(2020, 6, 1), 80.0, "C", None, "LYNN, MA"),
        (5, "P2", None, ts(2020, 6, 1), 80.0, "C", "No", None),
        (6, "P3", "LOT 9", ts(2020, 7, 1), 60.0, "E", "maybe", "MA"),
    ]
    full = [
        (uid, parcel, "RESIDENTIAL", addr, when, price, ref, vacant, "OWNER", owner, 1.0, "D",
         1.0, 2.0, 3.0, 2000, 3, 2, 1)
        for uid, parcel, addr, when, price, ref, vacant, owner in base
    ]
    return spark.createDataFrame(full, PROPERTY_SALES)


def test_full_clean(sales):
    cleaned = cleaning.clean_property_sales(sales)
    got = rows(
        cleaned, "UniqueID", "PropertySplitAddress", "PropertySplitCity", "OwnerSplitAddress",
        "OwnerSplitCity", "OwnerSplitState", "SoldAsVacant",
    )
    assert got == [
        (1, "5 OAK ST", " LYNN", "5 OAK ST", " LYNN", " MA", "Yes"),
        (2, "5 OAK ST", " LYNN", " OAK ST", " LYNN", " MA", "No"),
        (3, "7 OAK ST", " APT 2, LYNN", None, None, None, "Yes"),
        (4, None, None, None, "LYNN", " MA", None),
        (5, None, None, None, None, None, "No"),
        (6, "LOT 9", None, None, None, "MA", "maybe"),
    ]
    for dropped in cleaning.UNUSED_COLUMNS:
        assert dropped not in cleaned.columns
    assert dict(cleaned.dtypes)["SaleDateConverted"] == "date"


def test_fill_candidates_and_conflicts(sales):
    pairs = cleaning.fill_candidates(sales)
    assert rows(pairs, "ParcelID", "peer_value", "filled_value") == [
        ("P1", "5 OAK ST, LYNN", "5 OAK ST, LYNN"),
        ("P1", "7 OAK ST, APT 2, LYNN", "7 OAK ST, APT 2, LYNN"),
        ("P2", None, None),
        ("P2", None, None),
    ]
    conflicts = cleaning.fill_conflicts(sales)
    assert rows(conflicts, "ParcelID", "null_rows", "donor_values", "filled_value") == [
        ("P1", 1, 2, "5 OAK ST, LYNN"), ("P2", 2, 0, None)
    ]


def test_vacancy_counts_show_null_group_with_zero(sales):
    counts = cleaning.vacancy_counts(sales)
    assert (None, 0) in rows(counts, "SoldAsVacant", "Count")
    assert [r.Count for r in counts.collect()] == sorted(r.Count for r in counts.collect())


def test_duplicates_need_standardized_and_filled_rows(sales):
    raw_dups = cleaning.find_duplicates(cleaning.standardize_sale_date(sales))
    assert [r.UniqueID for r in raw_dups.collect()] == [5]
    prepared = cleaning.fill_from_peers(cleaning.standardize_sale_date(sales))
    dups = cleaning.find_duplicates(prepared)
    assert rows(dups, "UniqueID", "row_num") == [(2, 2), (5, 2)]
    assert sorted(r.UniqueID for r in cleaning.remove_duplicates(prepared).collect()) == [1, 3, 4, 6]


def test_owner_address_shapes(sales):
    assert rows(cleaning.owner_address_shapes(sales), "parts", "addresses") == [
        (None, 1), (1, 1), (2, 1), (3, 1), (4, 1), (5, 1)
    ]


def test_drop_columns_refuses_unknown_names(sales):
    with pytest.raises(ValueError):
        cleaning.drop_columns(sales, ["NoSuchColumn"])


def test_inspect_table(sales):
    view = cleaning.inspect_table(sales, ["ParcelID", "PropertyAddress"], ["ParcelID", "PropertyAddress"])
    assert view.columns == ["ParcelID", "PropertyAddress"]
    assert [r.ParcelID for r in view.collect()] == ["P1", "P1", "P1", "P2", "P2", "P3"]
    with pytest.raises(ValueError):
        cleaning.inspect_table(sales, ["Nope"])


def test_a_hot_account_with_a_third_of_all_rows(spark):
    # Made-up purchases: one account holds a third of the rows.
    products = spark.createDataFrame([(i, f"item{i % 5}", i % 7 or None) for i in range(1, 31)], PRODUCTS)
    members = spark.createDataFrame([("hot", D(2021, 3, 1)), ("c1", D(2021, 1, 20))], MEMBERSHIPS)
    purchases_rows = []
    for i in range(3000):
        customer = "hot" if i % 3 == 0 else f"c{i % 17}"
        purchases_rows.append((customer, D(2021, 1, 1) + dt.timedelta(days=i % 90), (i % 30) + 1))
    purchases = spark.createDataFrame(purchases_rows, PURCHASES)
    ranked = loyalty.first_purchase_as_member(purchases, products, members)
    # Brute force: every member purchase on the first day on or after joining.
    joined_day = {"hot": D(2021, 3, 1), "c1": D(2021, 1, 20)}
    names = {r.product_id: r.product_name for r in products.collect()}
    expected = []
    for customer, join in joined_day.items():
        days = [d for c, d, _ in purchases_rows if c == customer and d >= join]
        first = min(days)
        expected += [(c, names[p]) for c, d, p in purchases_rows if c == customer and d == first]
    assert rows(ranked, "customer_id", "product_name") == sorted(expected, key=_order)
    spend = {r.customer_id: r.total_amount for r in loyalty.customer_spend(purchases, products).collect()}
    prices = {r.product_id: r.price for r in products.collect()}
    hot_prices = [prices[p] for c, _, p in purchases_rows if c == "hot" and prices[p] is not None]
    assert spend["hot"] == sum(hot_prices)


def test_split_options(spark, sales):
    trimmed = cleaning.split_property_address(sales, trim=True)
    assert rows(trimmed.where("UniqueID = 3"), "PropertySplitAddress", "PropertySplitCity") == [
        ("7 OAK ST", "APT 2, LYNN")
    ]
    strict = cleaning.split_property_address(sales, on_missing="error")
    with pytest.raises(Exception):
        strict.collect()
    undotted = cleaning.split_owner_address(sales, dotted=False, trim=True)
    assert rows(undotted.where("UniqueID = 3"), "OwnerSplitAddress", "OwnerSplitCity", "OwnerSplitState") == [
        ("5 N. OAK ST.", "LYNN", "MA")
    ]


def test_raw_read_strips_blanks_from_column_names(spark):
    from trestle.sources import new_target, read_raw
    from trestle.sources.schemas import schema_of

    # A made-up raw file whose id column name carries a trailing blank.
    path = new_target(spark, "padded-names")
    spark.createDataFrame([(7, "P1")], "`UniqueID ` bigint, ParcelID string").write.parquet(path)
    df = read_raw(spark, path, schema_of("UniqueID bigint, ParcelID string"))
    assert df.columns == ["UniqueID", "ParcelID"]
    assert [tuple(r) for r in df.collect()] == [(7, "P1")]
