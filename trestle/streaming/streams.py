"""Streaming queries that keep customer spend, visit streaks, daily totals, running
doses and de-duplicated sales current while rows arrive."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trestle.functions import ratio_percent
from trestle.operators import VersionedTable
from trestle.plans.timeseries import jobs as series
from trestle.sources import DAILY_DOSES, DAILY_OUTCOMES, PROPERTY_SALES, PURCHASES, schema_of


@dataclass(frozen=True)
class FileSource:
    """Files a stream watches: a folder and a file-name pattern within it."""

    folder: str
    pattern: str = "*.parquet"
    max_files_per_trigger: int | None = None

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        reader = spark.readStream.schema(schema).option("pathGlobFilter", self.pattern)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(self.folder)


@dataclass
class StreamingJob:
    """A started streaming query and the table it keeps current."""

    query: StreamingQuery
    table: VersionedTable

    def result(self) -> DataFrame:
        """Wait for the query to finish the available input and read the current table."""
        self.query.awaitTermination()
        return self.table.read()


def _upsert_batches(table: VersionedTable, compact_every: int | None):
    def upsert(batch: DataFrame, epoch: int) -> None:
        table.write(batch, epoch)
        if compact_every and (epoch + 1) % compact_every == 0:
            table.compact(epoch)

    return upsert


def _start(
    rows: DataFrame,
    table: VersionedTable,
    checkpoint: str,
    once: bool,
    compact_every: int | None = None,
) -> StreamingQuery:
    writer = (
        rows.writeStream.outputMode("update")
        .foreachBatch(_upsert_batches(table, compact_every))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return writer.start()


CUSTOMER_SPEND = schema_of("customer_id string, total_amount bigint")


def stream_customer_spend(
    spark: SparkSession,
    purchases: FileSource,
    products: DataFrame,
    target: str,
    checkpoint: str,
    once: bool = True,
    compact_every: int | None = None,
) -> StreamingJob:
    """Keep each customer's total spend current as purchase files arrive.

    The menu is a fixed table joined to each micro-batch; the running sums are
    the only state, one row per customer.
    """
    stream = purchases.read(spark, PURCHASES)
    menu = products.select("product_id", "price")
    totals = stream.join(menu, "product_id").groupBy("customer_id").agg(
        F.sum(F.col("price").cast("bigint")).alias("total_amount")
    )
    table = VersionedTable(spark, target, CUSTOMER_SPEND, ["customer_id"])
    return StreamingJob(_start(totals, table, checkpoint, once, compact_every), table)


#: Days that may pass between two visits of one streak.
STREAK_GAP_DAYS = 7
VISIT_STREAKS = schema_of("customer_id string, streak_start date, streak_end date, visit_days bigint")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _streaks(days: Column, gap_days: int) -> Column:
    """The streaks in an array of distinct days, as an array of (streak_start, streak_end, visit_days)."""

    def cut(ordered: Column) -> Column:
        def begins(at: Column) -> Column:
            return (at == 0) | (F.datediff(F.get(ordered, at), F.get(ordered, at - 1)) > gap_days)

        def between(first: Column) -> Column:
            def streak(start: Column, number: Column) -> Column:
                after = F.coalesce(F.get(first, number + 1), F.size(ordered))
                return F.struct(
                    F.get(ordered, start).alias("streak_start"),
                    F.get(ordered, after - 1).alias("streak_end"),
                    (after - start).cast("bigint").alias("visit_days"),
                )

            return F.transform(first, streak)

        return _once(F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), begins), between)

    return _once(F.array_sort(days), cut)


def stream_visit_streaks(
    spark: SparkSession,
    purchases: FileSource,
    target: str,
    checkpoint: str,
    gap_days: int = STREAK_GAP_DAYS,
    once: bool = True,
    compact_every: int | None = None,
) -> StreamingJob:
    """Keep each customer's streaks of regular visits current as purchase files arrive.

    A streak is a longest run of visit days, each at most ``gap_days`` after the one
    before. The state is the set of each customer's visit days, so repeated rows
    change nothing and a row may come any time later: it lengthens a streak, or joins
    two. A micro-batch rewrites the streaks of its own customers and reads no others.
    """
    visits = purchases.read(spark, PURCHASES).where("order_date IS NOT NULL")
    days = visits.groupBy("customer_id").agg(F.collect_set("order_date").alias("days"))
    streaks = days.select("customer_id", F.inline(_streaks(F.col("days"), gap_days)))
    table = VersionedTable(spark, target, VISIT_STREAKS, ["customer_id"])
    return StreamingJob(_start(streaks, table, checkpoint, once, compact_every), table)


DAILY_TOTALS = schema_of(
    "date date, total_cases double, total_deaths double, death_percentage double"
)


def stream_daily_totals(
    spark: SparkSession,
    outcomes: FileSource,
    target: str,
    checkpoint: str,
    once: bool = True,
    compact_every: int | None = None,
) -> StreamingJob:
    """Keep daily totals of new cases and deaths current; a late row updates its own date."""
    stream = series.location_level(outcomes.read(spark, DAILY_OUTCOMES))
    totals = (
        stream.groupBy("date")
        .agg(F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths"))
        .withColumn("death_percentage", ratio_percent("total_deaths", "total_cases"))
    )
    table = VersionedTable(spark, target, DAILY_TOTALS, ["date"])
    return StreamingJob(_start(totals, table, checkpoint, once, compact_every), table)


RUNNING_DOSES = schema_of(
    "continent string, location string, date date, population double, "
    "new_vaccinations string, rolling_people_vaccinated bigint"
)
_ARRIVAL = schema_of(
    "kind string, continent string, location string, date date, population double, "
    "new_vaccinations string"
)


def stream_running_doses(
    spark: SparkSession,
    outcomes: FileSource,
    doses: FileSource,
    target: str,
    checkpoint: str,
    once: bool = True,
) -> StreamingJob:
    """Keep running dose totals current while outcome and dose rows arrive in any order.

    Every micro-batch stores its rows, then recomputes the running totals of
    the locations it touched from all rows received for them, and replaces
    those locations in the result. A late row therefore revises every later
    total of its location, and nothing else is recomputed.
    """
    location_rows = series.location_level(outcomes.read(spark, DAILY_OUTCOMES)).select(
        F.lit("outcome").alias("kind"),
        "continent",
        "location",
        "date",
        "population",
        F.lit(None).cast("string").alias("new_vaccinations"),
    )
    dose_rows = doses.read(spark, DAILY_DOSES).select(
        F.lit("dose").alias("kind"),
        F.lit(None).cast("string").alias("continent"),
        "location",
        "date",
        F.lit(None).cast("double").alias("population"),
        "new_vaccinations",
    )
    arrivals = location_rows.unionByName(dose_rows)
    received = f"{target.rstrip('/')}/received"
    table = VersionedTable(spark, f"{target.rstrip('/')}/result", RUNNING_DOSES, ["location"])
    full = T.StructType(_ARRIVAL.fields + [T.StructField("version", T.LongType(), True)])

    def merge(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{received}/version={int(epoch)}")
        touched = batch.select("location").distinct()
        rows = spark.read.schema(full).parquet(received).join(touched, "location", "left_semi")
        located = rows.where(F.col("kind") == "outcome").select(
            "continent", "location", "date", "population"
        )
        dosed = rows.where(F.col("kind") == "dose").select("location", "date", "new_vaccinations")
        running = series.running_doses(located, dosed, ordered=False)
        table.write(running, epoch, touched=touched)

    writer = (
        arrivals.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    return StreamingJob(writer.start(), table)


SALE_GROUP = ("ParcelID", "PropertyAddress", "SalePrice", "sale_day", "LegalReference")
_KEPT_SALES = T.StructType(PROPERTY_SALES.fields + [T.StructField("sale_day", T.DateType(), True)])


@dataclass
class SaleDedupeJob(StreamingJob):
    """The de-duplicating stream; its result has the raw sales columns only."""

    def result(self) -> DataFrame:
        return super().result().select(*PROPERTY_SALES.names)


def stream_sale_dedupe(
    spark: SparkSession,
    sales: FileSource,
    target: str,
    checkpoint: str,
    once: bool = True,
    compact_every: int | None = None,
) -> SaleDedupeJob:
    """Keep one record per repeated sale, the one with the smallest UniqueID, as sales arrive.

    Records repeat when they agree on parcel, address as received, price, sale
    day and legal reference, NULLs equal. The state is the kept record per
    group; a later record with a smaller UniqueID replaces it.
    """
    stream = sales.read(spark, PROPERTY_SALES)
    keys = [
        "ParcelID",
        "PropertyAddress",
        "SalePrice",
        F.col("SaleDate").cast("date").alias("sale_day"),
        "LegalReference",
    ]
    record = F.struct(*[F.col(c) for c in PROPERTY_SALES.names])
    kept = stream.groupBy(*keys).agg(F.min(record).alias("_kept")).select(
        "sale_day", *[F.col(f"_kept.{c}").alias(c) for c in PROPERTY_SALES.names]
    )
    table = VersionedTable(spark, target, _KEPT_SALES, list(SALE_GROUP))
    return SaleDedupeJob(_start(kept, table, checkpoint, once, compact_every), table)
