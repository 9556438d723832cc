"""Similar epidemic curves against the correlations of all pairs, on made-up reports."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from trestle.plans.timeseries import similar_curves
from trestle.sources import schemas

MONDAY = dt.date(2021, 1, 4)


def _reports(spark, rows):
    """Reports of (location, days after a Monday, new cases), each of its own hour."""
    full = [
        (number, dt.datetime(2021, 6, 1) + dt.timedelta(hours=number), "X", None if place.startswith("Region") else "Europe",
         place, MONDAY + dt.timedelta(days=day), 100.0, None, cases, None, None)
        for number, (place, day, cases) in enumerate(rows)
    ]
    return spark.createDataFrame(full, schemas.OUTCOME_REPORTS)


def test_weeks_of_few_places_by_hand(spark):
    rows = [
        ("A", 0, 1.0), ("A", 6, 1.0), ("A", 7, 4.0), ("A", 28, 0.0),  # weeks: 2 4 0 0 0
        ("B", 0, 9.0), ("B", 0, 20.0), ("B", 8, 40.0), ("B", 9, None), ("B", 9, float("nan")),  # 20 40 0 0 0: ten times A
        ("C", 28, 5.0),  # 0 0 0 0 5
        ("Flat", 0, 0.0), ("Region", 0, 7.0), ("Region", 70, 7.0),
    ]
    found = {(row.location, row.similar_location): row.correlation for row in
             similar_curves.similar_epidemic_curves(_reports(spark, rows)).collect()}
    assert found.keys() == {(a, b) for a in "ABC" for b in "ABC" if a != b}
    curves = np.array([[2, 4, 0, 0, 0], [20, 40, 0, 0, 0], [0, 0, 0, 0, 5]])
    for (a, b), value in found.items():
        assert abs(value - np.corrcoef(curves["ABC".index(a)], curves["ABC".index(b)])[0, 1]) < 1e-12


def test_nothing_to_compare(spark):
    assert similar_curves.similar_epidemic_curves(_reports(spark, [])).count() == 0
    assert similar_curves.similar_epidemic_curves(_reports(spark, [("A", 0, 1.0), ("A", 7, 2.0)])).count() == 0


def test_most_similar_curves_are_found_in_few_cells(spark, monkeypatch):
    # 40 courses with 30 noisy copies each, and blocks so small that cells are dealt over several.
    monkeypatch.setattr(similar_curves, "BLOCK_CURVES", 16)
    random = np.random.default_rng(7)
    curves = np.repeat(random.normal(size=(40, 60)), 30, axis=0) + 0.3 * random.normal(size=(1200, 60))
    curves -= curves.mean(axis=1, keepdims=True)
    curves /= np.linalg.norm(curves, axis=1, keepdims=True)
    names = np.array([f"L{i}" for i in range(len(curves))])
    table = spark.createDataFrame(pd.DataFrame({"location": names, "curve": curves.tolist()}))
    found = similar_curves.similar_curves(table).toPandas()

    products = curves @ curves.T
    np.fill_diagonal(products, -1)
    true = {(names[i], names[j]) for i in range(len(names)) for j in np.argsort(-products[i])[:5]}
    rows = set(zip(found["location"], found["similar_location"]))
    assert len(rows) == len(found) and found.groupby("location").size().max() <= 5
    assert len(true & rows) >= 0.9 * len(true)
    at = {name: i for i, name in enumerate(names)}
    shown = [products[at[a], at[b]] for a, b in zip(found["location"], found["similar_location"])]
    assert np.allclose(found["correlation"], shown)

    centres = curves[random.permutation(len(curves))[:35]]
    sample = pd.DataFrame({"location": names[::5], "curve": list(curves[::5])})
    assert similar_curves.cells_to_search(table, centres, sample, 5, 0.98) < 18
