"""Shared table operators: grouping, exact numbering, running totals, upsert tables."""

from trestle.operators.grouping import (
    expand_counts,
    first_per_group,
    keep_lowest_id,
    top_ties,
    value_counts,
)
from trestle.operators.numbering import row_number_within
from trestle.operators.running import running_pair_totals
from trestle.operators.skew import spread_keys
from trestle.operators.versioned import VersionedTable

__all__ = [
    "VersionedTable",
    "expand_counts",
    "first_per_group",
    "keep_lowest_id",
    "row_number_within",
    "running_pair_totals",
    "spread_keys",
    "top_ties",
    "value_counts",
]
