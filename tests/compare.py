"""Helpers that compare a Spark result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "property_sales",
    "owner_sales",
    "daily_outcomes",
    "daily_doses",
    "outcome_reports",
    "purchases",
    "products",
    "memberships",
    "order_lines",
)


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, decimal.Decimal):
        return ("d", str(value.normalize()) if value == value.to_integral() else str(value))
    if isinstance(value, dt.datetime):
        return ("t", value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return ("t", value.isoformat())
    if value is None:
        return ("null",)
    return ("v", value)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def normalized(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_rows(df: DataFrame, root: str, sql: str) -> None:
    columns, expected = duckdb_rows(root, sql)
    assert df.columns == columns, f"columns differ: {df.columns} != {columns}"
    got = normalized(spark_rows(df))
    want = normalized(expected)
    assert len(got) == len(want), f"row counts differ: {len(got)} != {len(want)}"
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
