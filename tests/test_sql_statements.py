"""Each job equals the SQL statement kept beside it, on two scales and on the odd tables."""

from __future__ import annotations

import importlib

import pytest

from tests.compare import assert_same_rows
from trestle.plans import sql_statement, sql_statement_names

WORKLOADS = ("cleaning", "loyalty", "timeseries")
CASES = [(w, n) for w in WORKLOADS for n in sql_statement_names(w)]


@pytest.mark.parametrize("workload,name", CASES, ids=[f"{w}.{n}" for w, n in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_job_matches_sql(spark, request, scale, workload, name):
    root = request.getfixturevalue(scale)
    run = getattr(importlib.import_module(f"trestle.plans.{workload}.queries"), name)
    assert_same_rows(run(spark, root), root, sql_statement(workload, name))


def test_every_statement_has_a_job():
    for workload in WORKLOADS:
        module = importlib.import_module(f"trestle.plans.{workload}.queries")
        for name in sql_statement_names(workload):
            assert callable(getattr(module, name, None)), f"{workload}.{name}"
