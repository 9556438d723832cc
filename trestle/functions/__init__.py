"""Native column expressions used by the jobs: number parsing, ratios, labels, text splits."""

from trestle.functions.columns import (
    is_whole_number_text,
    loosely_equals,
    loosely_in,
    part_count,
    parts_from_right,
    percent_label,
    ratio_percent,
    recode,
    split_first,
    split_parts,
    whole_number,
)

__all__ = [
    "is_whole_number_text",
    "loosely_equals",
    "loosely_in",
    "part_count",
    "parts_from_right",
    "percent_label",
    "ratio_percent",
    "recode",
    "split_first",
    "split_parts",
    "whole_number",
]
