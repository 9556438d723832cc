"""Joining rows with facts about their groups, one of which holds most rows."""

from __future__ import annotations

from trestle.llm.hot_groups import join_groups


def test_each_row_meets_its_group_once(spark, monkeypatch):
    monkeypatch.setattr("trestle.llm.hot_groups.LARGE_PART", 4)
    rows = spark.createDataFrame([(i, 0 if i < 30 else i // 2) for i in range(40)], "id int, key int")
    groups = rows.groupBy("key").count().where("count > 1 AND key <> 17")
    found = {row.id: (row.key, row["count"]) for row in join_groups(rows, groups, ["key"], "count").collect()}
    assert found == {i: (0, 30) if i < 30 else (i // 2, None if i // 2 == 17 else 2) for i in range(40)}
