"""The cleaning jobs run over a folder holding the raw ``property_sales`` table.

Each function takes a SparkSession and the folder of the Parquet file. The raw
table is read with its declared schema and blanks stripped from column names.
The full cleans write their result to a new folder under the session's work
folder and return it read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trestle.plans.cleaning import jobs, owner_matching, price_index
from trestle.sources import new_target, read_table, write_new_table


def _sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "property_sales")


def _standardized_and_filled(spark: SparkSession, root: str) -> DataFrame:
    return jobs.fill_from_peers(jobs.standardize_sale_date(_sales(spark, root)))


def clean_property_sales(spark: SparkSession, root: str) -> DataFrame:
    """Full clean of the sales table, written to a new target and read back; duplicates kept."""
    cleaned = jobs.clean_property_sales(_sales(spark, root))
    return write_new_table(cleaned, new_target(spark, "clean_property_sales"))


def clean_dedupe_property_sales(spark: SparkSession, root: str) -> DataFrame:
    """Full clean that also keeps only the lowest UniqueID of each repeated sale."""
    cleaned = jobs.clean_property_sales(_sales(spark, root), dedupe=True)
    return write_new_table(cleaned, new_target(spark, "clean_dedupe_property_sales"))


def standardize_sale_date(spark: SparkSession, root: str) -> DataFrame:
    """Sales with SaleDate cut to midnight and the day added as SaleDateConverted."""
    return jobs.standardize_sale_date(_sales(spark, root))


def address_fill_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Preview of the fill: each sale lacking an address paired with every other sale of its parcel."""
    return jobs.fill_candidates(_sales(spark, root))


def address_fill_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Parcels with missing addresses: rows lacking one, distinct donors, and the donor picked."""
    return jobs.fill_conflicts(_sales(spark, root))


def fill_property_address(spark: SparkSession, root: str) -> DataFrame:
    """Sales with a missing address filled from the smallest address of the same parcel."""
    return jobs.fill_from_peers(_sales(spark, root))


def owner_address_fill(spark: SparkSession, root: str) -> DataFrame:
    """Sales with a missing owner address filled from the same owner's other sales of the parcel."""
    return jobs.fill_from_peers(read_table(spark, root, "owner_sales"), ["ParcelID", "OwnerName"], "OwnerAddress")


def split_property_address(spark: SparkSession, root: str) -> DataFrame:
    """Sales with the property address split at its first comma into street and city."""
    return jobs.split_property_address(_sales(spark, root))


def split_owner_address(spark: SparkSession, root: str) -> DataFrame:
    """Sales with the owner address split into street, city and state from the right."""
    return jobs.split_owner_address(_sales(spark, root))


def owner_address_shape_profile(spark: SparkSession, root: str) -> DataFrame:
    """How many owner addresses have each number of comma-or-period parts."""
    return jobs.owner_address_shapes(_sales(spark, root))


def sold_as_vacant_counts(spark: SparkSession, root: str) -> DataFrame:
    """Each raw vacancy-flag value and its count, fewest first."""
    return jobs.vacancy_counts(_sales(spark, root))


def recode_sold_as_vacant(spark: SparkSession, root: str) -> DataFrame:
    """Sales with the vacancy flag Y/N rewritten as Yes/No."""
    return jobs.recode_values(_sales(spark, root))


def sold_as_vacant_counts_after_recode(spark: SparkSession, root: str) -> DataFrame:
    """Vacancy-flag counts after the recode, to confirm it."""
    return jobs.vacancy_counts(jobs.recode_values(_sales(spark, root)))


def find_duplicate_sales(spark: SparkSession, root: str) -> DataFrame:
    """Every repeated sale record but the first of its group, with its number row_num."""
    return jobs.find_duplicates(_standardized_and_filled(spark, root))


def remove_duplicate_sales(spark: SparkSession, root: str) -> DataFrame:
    """One record per group of repeated sales, the lowest UniqueID."""
    return jobs.remove_duplicates(_standardized_and_filled(spark, root))


def sorted_sales_by_parcel(spark: SparkSession, root: str) -> DataFrame:
    """The raw sales ordered by parcel, for looking at parcels with several sales."""
    return jobs.sorted_by_parcel(_sales(spark, root))


def land_use_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each land-use class with case and blanks folded, its sales and raw spellings."""
    return jobs.land_use_profile(_sales(spark, root))


def repeat_sales_index(spark: SparkSession, root: str) -> DataFrame:
    """Yearly property prices by the growth between sales of the same parcel."""
    return price_index.repeat_sales_index(_standardized_and_filled(spark, root))


def matched_owner_names(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of owner names that probably are spellings of one owner."""
    return owner_matching.matched_owner_names(read_table(spark, root, "owner_sales"))
