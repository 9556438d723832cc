"""Matching of owner names, with misspellings made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from trestle.plans.cleaning import owner_matching
from trestle.sources import read_table, schemas


def _slip(name: str, rng: random.Random) -> str:
    """One letter changed, missing, extra, or swapped with its neighbour."""
    at = rng.randrange(len(name) - 1)
    return rng.choice(
        [
            name[:at] + rng.choice("QXZ") + name[at + 1 :],
            name[:at] + name[at + 1 :],
            name[:at] + rng.choice("QXZ") + name[at:],
            name[:at] + name[at + 1] + name[at] + name[at + 2 :],
        ]
    )


def _plain(name: str) -> str:
    return "".join(name.upper().split())


@pytest.mark.parametrize("hot", [False, True])
def test_planted_misspellings_are_found(spark, sf001, hot):
    """``hot`` gives a third of all sales one address, as a shared office would."""
    rng = random.Random(5)
    rows = [list(row) for row in read_table(spark, sf001, "owner_sales").collect()]
    if hot:
        for row in rows[::3]:
            row[4] = "1  OFFICE PL, TOWN, ST"
    planted = set()
    for row in rows[::9]:
        if row[3] and row[4]:
            wrong = _slip(row[3], rng)
            rows.append([10**6 + len(rows), f"new {len(rows)}", row[2], wrong, row[4]])
            if _plain(wrong) != _plain(row[3]):
                planted.add((min(row[3], wrong), max(row[3], wrong)))
    sales = spark.createDataFrame([tuple(row) for row in rows], schemas.OWNER_SALES)
    found = owner_matching.matched_owner_names(sales).collect()
    pairs = {(row.owner_name, row.other_name) for row in found}
    assert len(pairs) == len(found) and all(a < b for a, b in pairs)
    assert len(planted & pairs) >= 0.95 * len(planted) > 50
    held = {}
    for _, parcel, _, name, address in rows:
        held.setdefault(name, set()).update({("parcel", parcel), ("address", address)} - {("address", None)})
    wrong = [pair for pair in pairs if _plain(pair[0]) != _plain(pair[1]) and not held[pair[0]] & held[pair[1]]]
    assert not wrong


def test_rare_values_say_more():
    chances = {4: 0.25, 36: 0.0001, None: 0.7499}
    counts = {(1, 36, None): 5, (1, 4, None): 40, (1, None, None): 60, (0, 4, 4): 1}
    sure = owner_matching.match_probabilities(counts, chances, chances)
    # Of 60 unrelated pairs that share nothing follow 107 in all; 20 of them share a common address.
    assert sure[1, 36, None] > 0.99 and sure[1, 4, None] == pytest.approx(0.5, abs=0.01)
    assert (1, None, None) not in sure and sure[0, 4, 4] > 0.9


def test_candidates_by_hand(spark):
    names = ["SMITH, JO", "smith,jo ", "SMITH, JON", "SMIHT, JO", "SMYTH, JOE", "AB", "AC", "", " ", None]
    sales = spark.createDataFrame([(i, "p", None, name, None) for i, name in enumerate(names)], schemas.OWNER_SALES)
    found = {(r.owner_name, r.other_name): r.slips for r in owner_matching.name_candidates(sales).collect()}
    assert found == {
        ("SMITH, JO", "smith,jo "): 0, ("SMITH, JO", "SMITH, JON"): 1, ("SMITH, JON", "smith,jo "): 1,
        ("SMIHT, JO", "SMITH, JO"): 2, ("SMIHT, JO", "smith,jo "): 2,
    }
    assert owner_matching.matched_owner_names(sales.where(F.lit(False))).count() == 0
