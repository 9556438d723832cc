"""Column expressions shared by the jobs.

All are built from Spark's native functions, so they compile into whole-stage
code and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def _col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: ColumnLike, dtype: str = "bigint") -> Column:
    """Read count text as a number: blanks around it are removed and empty text is NULL.

    Text that is not a whole number raises, so a bad value surfaces instead of
    silently turning into NULL. Loaders that must keep going quarantine such rows
    with :func:`is_whole_number_text` first.
    """
    text = F.trim(_col(c))
    return F.when(text != F.lit(""), text.cast(dtype))


def is_whole_number_text(c: ColumnLike, dtype: str = "bigint") -> Column:
    """True where text is NULL, empty or blank, or a whole number that fits ``dtype``.

    A whole number is an optional sign followed by digits, with optional blanks
    around it.
    """
    text = F.trim(_col(c))
    fits = text.rlike(r"^[+-]?[0-9]+$") & text.try_cast(dtype).isNotNull()
    return _col(c).isNull() | (text == F.lit("")) | fits


def ratio_percent(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """``numerator / denominator * 100`` on doubles, in that order; NULL for a zero divisor."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")) * F.lit(100)


def percent_label(value: ColumnLike) -> Column:
    """Print a percentage with two decimals and a percent sign, e.g. ``2.50%``.

    Rounding is half away from zero on the shortest decimal form of the double.
    A NULL value prints ``0.00%``.
    """
    rounded = F.round(_col(value), 2).cast("decimal(38,2)")
    shown = F.coalesce(rounded, F.lit(0).cast("decimal(38,2)"))
    return F.concat(shown.cast("string"), F.lit("%"))


def loosely_equals(c: ColumnLike, text: str) -> Column:
    """Text equality that ignores case and trailing blanks, as people read such codes."""
    return F.lower(F.rtrim(_col(c))) == F.lit(text.rstrip(" ").lower())


def loosely_in(c: ColumnLike, texts: Iterable[str]) -> Column:
    """:func:`loosely_equals` against any of several texts."""
    wanted = sorted({t.rstrip(" ").lower() for t in texts})
    return F.lower(F.rtrim(_col(c))).isin(wanted)


def recode(c: ColumnLike, mapping: Mapping[str, str]) -> Column:
    """Replace values matching a key of ``mapping`` (case and trailing blanks ignored).

    Every other value, NULL included, passes through unchanged.
    """
    source = _col(c)
    result = source
    for key, replacement in reversed(list(mapping.items())):
        result = F.when(loosely_equals(source, key), F.lit(replacement)).otherwise(result)
    return result


def split_first(c: ColumnLike, sep: str = ",") -> tuple[Column, Column]:
    """Text before the first ``sep`` and all text after it, blanks kept.

    Without a separator the whole value is the first part and the second is NULL.
    """
    parts = F.split(_col(c), _regex_literal(sep), 2)
    return F.try_element_at(parts, F.lit(1)), F.try_element_at(parts, F.lit(2))


def parts_from_right(
    c: ColumnLike,
    count: int,
    separators: str = ",.",
    max_parts: int | None = 4,
    trim: bool = False,
) -> list[Column]:
    """Parts 1..count of text cut at any of ``separators``, counted from the right.

    Empty or missing parts are NULL, and text with more than ``max_parts`` parts
    gives NULL for all of them, like a four-part dotted name; ``max_parts=None``
    sets no limit. With ``trim`` blanks around each part are removed first.
    """
    parts = split_parts(c, separators)
    picked = []
    for k in range(1, count + 1):
        part = F.try_element_at(parts, F.lit(-k))
        part = F.nullif(F.trim(part) if trim else part, F.lit(""))
        picked.append(part if max_parts is None else F.when(F.size(parts) <= F.lit(max_parts), part))
    return picked


def split_parts(c: ColumnLike, separators: str = ",.") -> Column:
    """Array of the pieces of text cut at any of ``separators``, empty pieces kept."""
    pattern = "[" + "".join("\\" + ch for ch in separators) + "]"
    return F.split(_col(c), pattern)


def part_count(c: ColumnLike, separators: str = ",.") -> Column:
    """Number of pieces of text cut at any of ``separators``; NULL for NULL text."""
    return F.when(_col(c).isNotNull(), F.size(split_parts(c, separators)))


def _regex_literal(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)
