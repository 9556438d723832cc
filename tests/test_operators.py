"""Shared operators against brute-force versions on small built tables."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trestle.operators import (
    VersionedTable,
    expand_counts,
    first_per_group,
    keep_lowest_id,
    row_number_within,
    running_pair_totals,
    top_ties,
    value_counts,
)
from trestle.sources import new_target


def _groups(spark, n=3000, seed=7):
    rng = random.Random(seed)
    ids = rng.sample(range(-5000, 200000), n)
    data = []
    for i, uid in enumerate(ids):
        # One group holds about a third of the rows; NULL keys form a group too.
        key = "hot" if i % 3 == 0 else rng.choice(["a", "b", None, "c"])
        data.append((uid, key, rng.choice([1, 2, None])))
    schema = T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("k", T.StringType()),
            T.StructField("j", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(data, schema)


def test_row_number_within_matches_a_plain_window(spark):
    df = _groups(spark)
    plain = df.withColumn(
        "row_num", F.row_number().over(Window.partitionBy("k", "j").orderBy("id")).cast("bigint")
    )
    expected = sorted(tuple(r) for r in plain.collect())
    for width in (7, 1000, 1 << 20):
        got = sorted(tuple(r) for r in row_number_within(df, ["k", "j"], "id", width=width).collect())
        assert got == expected, width


def test_keep_lowest_id_keeps_one_row_per_group(spark):
    df = _groups(spark)
    got = sorted(r.id for r in keep_lowest_id(df, ["k", "j"], "id").collect())
    expected = sorted(r.id for r in df.groupBy("k", "j").agg(F.min("id").alias("id")).collect())
    assert got == expected


def test_first_per_group_breaks_ties_by_carried_columns(spark):
    df = spark.createDataFrame(
        [("x", 2, "b"), ("x", 1, "z"), ("x", 1, "c"), ("y", None, "a"), ("y", 3, "q")],
        "g string, o int, c string",
    )
    got = sorted(tuple(r) for r in first_per_group(df, ["g"], ["o"], ["c"]).collect())
    assert got == [("x", 1, "c"), ("y", None, "a")]


def test_top_ties_and_expand_counts(spark):
    df = spark.createDataFrame(
        [("x", 1, 2), ("x", 1, 1), ("x", 2, 5), ("y", 3, 1)], "g string, d int, n bigint"
    )
    top = top_ties(df, ["g"], F.asc("d"))
    assert sorted(tuple(r) for r in top.collect()) == [("x", 1, 1), ("x", 1, 2), ("y", 3, 1)]
    assert sorted(tuple(r) for r in expand_counts(top, "n").collect()) == [
        ("x", 1), ("x", 1), ("x", 1), ("y", 3)
    ]


def test_value_counts_sorted_and_null_group_zero(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "v string")
    assert [tuple(r) for r in value_counts(df, "v").collect()][0] == (None, 0)


def test_running_pair_totals_match_a_window_over_the_pairs(spark):
    rng = random.Random(3)
    left = spark.createDataFrame(
        [(rng.choice("pq"), rng.randint(1, 9)) for _ in range(60)], "k string, d int"
    )
    right = spark.createDataFrame(
        [(rng.choice("pqr"), rng.randint(1, 9), rng.choice([None, 5, 7, 3000000000])) for _ in range(60)],
        "k string, d int, v bigint",
    )
    pairs = left.join(right, ["k", "d"])
    frame = Window.partitionBy("k").orderBy("d").rangeBetween(Window.unboundedPreceding, 0)
    brute = pairs.select("k", "d", F.sum("v").over(frame).alias("total")).distinct()
    got = running_pair_totals(left, right, ["k"], "d", F.col("v"), "total")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in brute.collect())


def test_versioned_table_replaces_keys_and_replays(spark):
    schema = T.StructType(
        [T.StructField("k", T.StringType()), T.StructField("v", T.LongType())]
    )
    table = VersionedTable(spark, new_target(spark, "versioned"), schema, ["k"])
    assert table.read().count() == 0
    table.write(spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], schema), 1)
    table.write(spark.createDataFrame([("a", 10), (None, 40)], schema), 2)
    table.write(spark.createDataFrame([("a", 10), (None, 40)], schema), 2)
    gone = spark.createDataFrame([("b",)], "k string")
    table.write(spark.createDataFrame([], schema), 3, touched=gone)
    current = sorted((tuple(r) for r in table.read().collect()), key=str)
    assert current == sorted([("a", 10), (None, 40)], key=str)
    before = sorted((tuple(r) for r in table.read(before=3).collect()), key=str)
    assert before == sorted([("a", 10), ("b", 3), (None, 40)], key=str)
    assert table.versions() == [1, 2, 3]


def test_versioned_table_compaction_keeps_the_same_rows(spark):
    schema = T.StructType(
        [T.StructField("k", T.StringType()), T.StructField("v", T.LongType())]
    )
    table = VersionedTable(spark, new_target(spark, "versioned-compact"), schema, ["k"])
    table.write(spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], schema), 1)
    table.write(spark.createDataFrame([("b", 20)], schema), 2, touched=spark.createDataFrame([("a",)], "k string"))
    before = sorted((tuple(r) for r in table.read().collect()), key=str)
    table.compact(2)
    assert sorted((tuple(r) for r in table.read().collect()), key=str) == before
    table.write(spark.createDataFrame([("c", 5), (None, 30)], schema), 3)
    assert sorted((tuple(r) for r in table.read().collect()), key=str) == sorted(
        [("b", 20), ("c", 5), (None, 30)], key=str
    )
    assert sorted((tuple(r) for r in table.read(before=2).collect()), key=str) == sorted(
        [("a", 1), ("b", 2), (None, 3)], key=str
    )


def test_spread_keys_gives_the_plain_join(spark):
    from trestle.operators import spread_keys

    rng = random.Random(11)
    # Made-up rows: key "hot" holds 40% of the large side.
    large = spark.createDataFrame(
        [(i, "hot" if i % 5 < 2 else f"k{i % 23}") for i in range(2000)], "id bigint, k string"
    )
    small = spark.createDataFrame(
        [(rng.choice(["hot", "k1", "k2", "zz"]), j) for j in range(40)], "k string, j int"
    )
    plain = small.join(large, "k").select("k", "j", "id")
    s_small, s_large = spread_keys(small, large.withColumnRenamed("k", "lk"), "id", 8)
    salted = s_small.join(
        s_large.withColumnRenamed("_salt", "_lsalt"),
        (F.col("k") == F.col("lk")) & (F.col("_salt") == F.col("_lsalt")),
    ).select("k", "j", "id")
    assert sorted(tuple(r) for r in salted.collect()) == sorted(tuple(r) for r in plain.collect())
    assert s_large.where("lk = 'hot'").select("_salt").distinct().count() == 8


def test_spread_keys_needs_a_sub_key(spark):
    import pytest

    from trestle.operators import spread_keys

    df = spark.createDataFrame([("a",)], "k string")
    with pytest.raises(ValueError):
        spread_keys(df, df, "k", 0)
