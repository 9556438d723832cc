"""Declared schemas of the raw tables and of the typed staging table.

Jobs read with these schemas instead of inferring them, so a file with an
unexpected type fails at the scan instead of deep inside a job.
"""

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,0)": T.DecimalType(18, 0),
}


def schema_of(spec: str) -> T.StructType:
    """A schema of nullable fields from ``"name type, name type, ..."``.

    Only the simple types these tables use are known; nothing is inferred, and
    no Spark session is needed.
    """
    fields = []
    for item in spec.split(", "):
        name, type_name = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


_schema = schema_of


PROPERTY_SALES = _schema(
    "UniqueID bigint, ParcelID string, LandUse string, PropertyAddress string, "
    "SaleDate timestamp_ntz, SalePrice double, LegalReference string, SoldAsVacant string, "
    "OwnerName string, OwnerAddress string, Acreage double, TaxDistrict string, "
    "LandValue double, BuildingValue double, TotalValue double, YearBuilt int, "
    "Bedrooms int, FullBath int, HalfBath int"
)

DAILY_OUTCOMES = _schema(
    "iso_code string, continent string, location string, date date, population double, "
    "total_cases string, new_cases double, total_deaths string, new_deaths double"
)

OUTCOME_REPORTS = T.StructType(
    [*_schema("report_id bigint, reported_at timestamp_ntz").fields, *DAILY_OUTCOMES.fields]
)

OWNER_SALES = _schema(
    "UniqueID bigint, ParcelID string, SaleDate timestamp_ntz, OwnerName string, OwnerAddress string"
)

ORDER_LINES = _schema(
    "order_id bigint, line_no int, customer_id string, order_date date, product_id int"
)

DAILY_DOSES = _schema("location string, date date, new_vaccinations string")

PURCHASES = _schema("customer_id string, order_date date, product_id int")

PRODUCTS = _schema("product_id int, product_name string, price int")

MEMBERSHIPS = _schema("customer_id string, join_date date")

# Typed staging table of the coverage job: the date becomes a timestamp at
# midnight and the three counts become whole decimals.
COVERAGE_STAGING = _schema(
    "continent string, location string, date timestamp_ntz, population decimal(18,0), "
    "new_vaccinations decimal(18,0), rolling_people_vaccinated decimal(18,0)"
)

RAW_TABLES = {
    "property_sales": PROPERTY_SALES,
    "owner_sales": OWNER_SALES,
    "daily_outcomes": DAILY_OUTCOMES,
    "outcome_reports": OUTCOME_REPORTS,
    "order_lines": ORDER_LINES,
    "daily_doses": DAILY_DOSES,
    "purchases": PURCHASES,
    "products": PRODUCTS,
    "memberships": MEMBERSHIPS,
}
