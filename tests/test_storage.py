"""Streams over both table layouts, repeated compactions, and reads that must fail."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql.utils import AnalysisException

from trestle.operators import VersionedTable
from trestle.plans.cleaning import jobs as cleaning
from trestle.plans.loyalty import jobs as loyalty
from trestle.sources import MEMBERSHIPS, PRODUCTS, PURCHASES, new_target, read_raw, schema_of
from trestle.streaming import queries as streaming


@pytest.mark.parametrize("layout", ["folder", "file"])
def test_stream_reads_every_row_without_the_local_disk(spark, tmp_path, monkeypatch, layout):
    day = dt.date(2021, 1, 1)
    bought = spark.createDataFrame([("a", day, 1), ("b", day, 1), ("a", day, 1)], PURCHASES).coalesce(1)
    spark.createDataFrame([(1, "tea", 4)], PRODUCTS).write.parquet(f"{tmp_path}/products.parquet")
    if layout == "folder":
        bought.write.parquet(f"{tmp_path}/purchases.parquet")
    else:
        bought.toPandas().to_parquet(f"{tmp_path}/purchases.parquet", index=False)
    monkeypatch.setattr(os.path, "isdir", lambda path: False)
    result = streaming.streaming_customer_spend(spark, str(tmp_path))
    assert sorted((row.customer_id, row.total_amount) for row in result.collect()) == [("a", 8), ("b", 4)]


def test_compaction_can_be_repeated(spark):
    schema = schema_of("k bigint, v string")
    table = VersionedTable(spark, new_target(spark, "twice"), schema, ["k"])
    table.write(spark.createDataFrame([(1, "a"), (2, "b")], schema), 1)
    for _ in range(3):
        table.write(spark.createDataFrame([(2, "c")], schema), 2)
        table.compact(2)
        assert sorted(map(tuple, table.read().collect())) == [(1, "a"), (2, "c")]


def test_only_a_missing_path_means_an_empty_table(spark, tmp_path):
    schema = schema_of("k bigint")
    assert VersionedTable(spark, f"{tmp_path}/none", schema, ["k"]).read().count() == 0
    table = VersionedTable(spark, f"{tmp_path}/other", schema, ["k"])
    table.path = "nosuchstore://table"
    with pytest.raises(Exception) as error:
        table.read()
    assert not isinstance(error.value, AnalysisException) or "PATH_NOT_FOUND" not in str(error.value)


def test_missing_column_is_an_error(spark, tmp_path):
    spark.range(2).write.parquet(f"{tmp_path}/t.parquet")
    with pytest.raises(ValueError, match="price"):
        read_raw(spark, f"{tmp_path}/t.parquet", schema_of("id bigint, price int"))


def test_visit_gap_counts_any_product(spark):
    bought = [("a", dt.date(2021, 1, 3), 99), ("a", dt.date(2021, 1, 9), 1), ("b", dt.date(2021, 1, 1), 1)]
    members = [("a", dt.date(2021, 1, 1)), ("b", dt.date(2021, 1, 2))]
    found = loyalty.member_visit_gap(
        spark.createDataFrame(bought, PURCHASES), spark.createDataFrame(members, MEMBERSHIPS)
    )
    assert [tuple(row) for row in found.collect()] == [("a", dt.date(2021, 1, 1), dt.date(2021, 1, 3), 2)]


def test_promotion_week_and_bonus_item_edges(spark):
    """The week is the joining day and six more; only January counts, and nothing doubles twice."""
    products = spark.createDataFrame([(1, "tea", 1), (2, "Sushi ", 1)], PRODUCTS)
    joined = spark.createDataFrame([("a", dt.date(2021, 1, 10)), ("b", dt.date(2021, 1, 28))], MEMBERSHIPS)
    bought = [
        ("a", dt.date(2021, 1, 9), 1), ("a", dt.date(2021, 1, 10), 1), ("a", dt.date(2021, 1, 16), 2),
        ("a", dt.date(2021, 1, 17), 1), ("a", dt.date(2021, 1, 31), 2), ("b", dt.date(2021, 2, 1), 1),
        ("b", dt.date(2021, 1, 31), 1),
    ]
    points = loyalty.promo_points(spark.createDataFrame(bought, PURCHASES), products, joined)
    assert sorted(map(tuple, points.collect())) == [("a", 10 + 20 + 20 + 10 + 20), ("b", 20)]


def test_duplicates_of_null_keys_are_found(spark):
    sales = spark.createDataFrame(
        [(3, None, "x"), (1, None, "x"), (2, "p", "x"), (7, None, "x")], "UniqueID long, ParcelID string, PropertyAddress string"
    )
    keys = ["ParcelID", "PropertyAddress"]
    assert [(r.UniqueID, r.row_num) for r in cleaning.find_duplicates(sales, keys).collect()] == [(3, 2), (7, 3)]
    assert sorted(r.UniqueID for r in cleaning.remove_duplicates(sales, keys).collect()) == [1, 2]
