"""Cleaning of the property-sales table, step by step and end to end.

Input: ``property_sales``, one recorded sale per row, with a unique UniqueID.
Each step returns a new DataFrame; a cleaned table is written once to a new
target and never over its input.

The steps, in the order the full clean applies them: cut the time of day from
SaleDate and add SaleDateConverted; fill a missing PropertyAddress from
another sale of the same parcel; split PropertyAddress at its first comma;
split OwnerAddress into street, city and state from the right, periods cutting
too; recode the vacancy flag Y/N to Yes/No; optionally drop repeated sale
records; drop the columns the split replaced.

Scale. A parcel, or a group of re-recorded copies, may hold a large share of
all rows. Filling shuffles only the rows that lack an address; the donors are
a partial aggregate. Dropping repeats keeps the smallest UniqueID per group by
a partial aggregate and a semi-join on the unique id. Numbering the repeats
cuts every group into ranges of ids, so no task sorts a whole group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trestle.functions import part_count, parts_from_right, recode, split_first
from trestle.operators import keep_lowest_id, row_number_within, value_counts
from trestle.operators.skew import SALT, spread_keys

# The columns whose agreement makes two sale records repeats of one sale.
DUPLICATE_KEYS = ("ParcelID", "PropertyAddress", "SalePrice", "SaleDate", "LegalReference")
# The vacancy flag's short spellings and what they stand for.
VACANCY_CODES = {"Y": "Yes", "N": "No"}
PROPERTY_SPLIT = ("PropertySplitAddress", "PropertySplitCity")
OWNER_SPLIT = ("OwnerSplitAddress", "OwnerSplitCity", "OwnerSplitState")
# Columns the cleaned table no longer needs once their content is split or converted.
UNUSED_COLUMNS = ("OwnerAddress", "TaxDistrict", "PropertyAddress", "SaleDate")


def standardize_sale_date(
    df: DataFrame, col: str = "SaleDate", out: str = "SaleDateConverted"
) -> DataFrame:
    """Set ``col`` to midnight of its own day, keeping its type, and add the day as ``out``."""
    day = F.col(col).cast("date")
    return df.withColumns({col: day.cast(df.schema[col].dataType), out: day})


def fill_from_peers(
    df: DataFrame,
    key: str | list[str] = "ParcelID",
    col: str = "PropertyAddress",
    peers: DataFrame | None = None,
) -> DataFrame:
    """Fill a NULL ``col`` with the smallest non-NULL ``col`` among rows of the same ``key``.

    ``key`` is a column or several; a NULL in one matches nothing. Rows keep
    their count and every other value; a row without a donor stays NULL. Only
    rows that need a value take part in the join. The donors are rows of
    ``peers``, by default of ``df`` itself.
    """
    donors = (df if peers is None else peers).where(F.col(col).isNotNull()).groupBy(key).agg(F.min(col).alias("_donor"))
    missing = (
        df.where(F.col(col).isNull())
        .join(donors, key, "left")
        .withColumn(col, F.col("_donor"))
        .select(*df.columns)
    )
    return df.where(F.col(col).isNotNull()).unionByName(missing)


def fill_candidates(
    df: DataFrame,
    key: str = "ParcelID",
    row_id: str = "UniqueID",
    col: str = "PropertyAddress",
    salts: int = 16,
) -> DataFrame:
    """Every (row lacking ``col``, other row of the same ``key``) pair with the value it would get.

    Columns: the key and value of the row lacking one, peer_key, peer_value and
    filled_value. Pairs repeat once per peer, as a preview of the fill. The peers
    of each key are spread over ``salts`` tasks (the few lacking rows are copied
    to each), so one huge parcel does not become one huge task.
    """
    lacking = df.where(F.col(col).isNull()).select(
        F.col(row_id).alias("_id"), F.col(key).alias(key), F.col(col).alias(col)
    )
    peers = df.select(
        F.col(row_id).alias("_peer_id"),
        F.col(key).alias("peer_key"),
        F.col(col).alias("peer_value"),
    )
    lacking, peers = spread_keys(lacking, peers, "_peer_id", salts)
    peers = peers.withColumnRenamed(SALT, "_peer_salt")
    pairs = lacking.join(
        peers,
        (F.col(key) == F.col("peer_key"))
        & (F.col(SALT) == F.col("_peer_salt"))
        & (F.col("_id") != F.col("_peer_id")),
    )
    return pairs.select(
        key, col, "peer_key", "peer_value", F.coalesce(F.col(col), F.col("peer_value")).alias("filled_value")
    )


def fill_conflicts(df: DataFrame, key: str = "ParcelID", col: str = "PropertyAddress") -> DataFrame:
    """Per ``key`` with a NULL ``col``: how many rows lack it, how many distinct donors exist,
    and the donor the fill picks (the smallest, NULL without one)."""
    profile = df.groupBy(key).agg(
        F.count(F.when(F.col(col).isNull(), F.lit(1))).alias("null_rows"),
        F.count_distinct(col).alias("donor_values"),
        F.min(col).alias("filled_value"),
    )
    return profile.where(F.col("null_rows") > 0)


def split_property_address(
    df: DataFrame,
    col: str = "PropertyAddress",
    outs: Sequence[str] = PROPERTY_SPLIT,
    sep: str = ",",
    trim: bool = False,
    on_missing: str = "keep",
) -> DataFrame:
    """Text before the first ``sep`` of ``col`` and all text after it, blanks kept.

    Without a separator the whole value is the address and the city is NULL;
    ``on_missing="error"`` makes such a value fail the job instead. ``trim``
    removes the blanks around both parts.
    """
    if on_missing not in ("keep", "error"):
        raise ValueError("on_missing must be 'keep' or 'error'")
    street, city = split_first(col, sep)
    if trim:
        street, city = F.trim(street), F.trim(city)
    if on_missing == "error":
        lacking = F.col(col).isNotNull() & (F.instr(F.col(col), sep) == 0)
        city = F.when(lacking, F.raise_error(F.lit(f"{col} has no '{sep}'"))).otherwise(city)
    return df.withColumns({outs[0]: street, outs[1]: city})


def split_owner_address(
    df: DataFrame,
    col: str = "OwnerAddress",
    outs: Sequence[str] = OWNER_SPLIT,
    sep: str = ",",
    trim: bool = False,
    dotted: bool = True,
) -> DataFrame:
    """Street, city and state as parts 3, 2 and 1 from the right, cutting at ``sep`` and periods.

    Empty or missing parts are NULL, and an address of more than four parts
    gives three NULLs. ``dotted=False`` cuts at ``sep`` alone with no part
    limit; ``trim`` removes the blanks around each part.
    """
    separators = sep + "." if dotted else sep
    state, city, street = parts_from_right(col, 3, separators, 4 if dotted else None, trim)
    return df.withColumns({outs[0]: street, outs[1]: city, outs[2]: state})


def owner_address_shapes(df: DataFrame, col: str = "OwnerAddress") -> DataFrame:
    """parts, addresses: how many rows have each number of comma-or-period pieces.

    NULL addresses form the NULL group.
    """
    return df.groupBy(part_count(col, ",.").alias("parts")).agg(
        F.count(F.lit(1)).alias("addresses")
    )


def recode_values(
    df: DataFrame, col: str = "SoldAsVacant", mapping: Mapping[str, str] = VACANCY_CODES
) -> DataFrame:
    """Rewrite ``col`` values equal to a key of ``mapping``, ignoring case and trailing blanks."""
    return df.withColumn(col, recode(col, mapping))


def vacancy_counts(df: DataFrame, col: str = "SoldAsVacant") -> DataFrame:
    """Each distinct value of ``col`` with its non-NULL count, fewest first."""
    return value_counts(df, col, "Count")


def find_duplicates(
    df: DataFrame, keys: Sequence[str] = DUPLICATE_KEYS, order_by: str = "UniqueID"
) -> DataFrame:
    """Every repeat of a sale record but the first, with its number ``row_num`` (2, 3, ...).

    Records are repeats when they agree on ``keys``, NULLs counting as equal,
    numbered by ascending ``order_by``. Sorted by PropertyAddress, NULLs first.
    """
    # Few groups repeat; only their rows are numbered and shuffled whole.
    groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    repeated = groups.select(F.struct(*keys).alias("_group"))
    rows = df.withColumn("_group", F.struct(*keys)).join(repeated, "_group", "left_semi").drop("_group")
    numbered = row_number_within(rows, list(keys), order_by, "row_num")
    # The unique id breaks ties so the range-partitioned sort can split a
    # heavily repeated address (or all NULL addresses) across tasks.
    return numbered.where(F.col("row_num") > 1).orderBy(
        F.asc_nulls_first("PropertyAddress"), F.asc(order_by)
    )


def remove_duplicates(
    df: DataFrame, keys: Sequence[str] = DUPLICATE_KEYS, order_by: str = "UniqueID"
) -> DataFrame:
    """One record per group of repeats: the one with the smallest unique ``order_by``."""
    return keep_lowest_id(df, list(keys), order_by)


def drop_columns(df: DataFrame, cols: Sequence[str] = UNUSED_COLUMNS) -> DataFrame:
    """Drop ``cols``; a name the table lacks is an error rather than silently ignored."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"cannot drop missing columns {missing}")
    return df.drop(*cols)


def inspect_table(
    df: DataFrame, cols: Sequence[str] | None = None, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Look at the table: all or some columns, optionally sorted.

    Names are checked first, so a typo fails instead of returning a wrong view.
    """
    wanted = list(cols) if cols else df.columns
    unknown = [c for c in [*wanted, *(order_by or [])] if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns {unknown}")
    view = df.select(*wanted)
    return view.orderBy(*order_by) if order_by else view


def sorted_by_parcel(df: DataFrame, key: str = "ParcelID", row_id: str = "UniqueID") -> DataFrame:
    """The table ordered by ``key`` in binary string order, to look at parcels with several sales.

    Within a parcel rows follow ``row_id``, which also lets the range-partitioned
    sort split a parcel with very many sales across tasks.
    """
    return df.orderBy(F.asc(key), F.asc(row_id))


def land_use_profile(df: DataFrame, col: str = "LandUse") -> DataFrame:
    """land_use, sales, spellings: each use class with case and surrounding blanks folded.

    ``land_use`` is the folded class (upper case, trimmed), ``sales`` its number
    of rows and ``spellings`` how many distinct raw spellings map to it, which
    shows where the class needs standardizing.
    """
    folded = F.upper(F.trim(F.col(col)))
    return df.groupBy(folded.alias("land_use")).agg(
        F.count(F.lit(1)).alias("sales"), F.count_distinct(col).alias("spellings")
    )


def clean_property_sales(
    df: DataFrame, dedupe: bool = False, peers: DataFrame | None = None
) -> DataFrame:
    """The full clean: date, fill, optional dedupe, splits, recode, unused columns dropped.

    The order matters: the address split and the duplicate test see filled
    addresses and sale days without a time. Where ``df`` is a part of a table,
    ``peers`` are the rows that may lend it an address.
    """
    cleaned = fill_from_peers(standardize_sale_date(df), peers=peers)
    if dedupe:
        cleaned = remove_duplicates(cleaned)
    cleaned = split_owner_address(split_property_address(cleaned))
    return drop_columns(recode_values(cleaned))
