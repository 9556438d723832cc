"""Incremental clean of property sales: merge arriving batches into the cleaned table.

After every batch the target holds exactly what a full clean of all rows
received so far would give. Cleaning is local to a row, but for the address fill,
which looks at sales of the same parcel. So a batch changes its own rows and, in
the parcels it touches, the rows that lack an address: parcels of its own rows and
those its rows moved away from when a UniqueID arrives again under another
parcel. No other row is cleaned or written again. Received raw rows and cleaned rows are both versioned upsert tables,
and a small marker per finished batch makes repeating a batch a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from trestle.operators import VersionedTable
from trestle.plans.cleaning import jobs as cleaning
from trestle.sources import PROPERTY_SALES, cast_to_schema, path_is_missing, schema_of

_FINISHED = schema_of("batch bigint")
_PARCEL = schema_of("ParcelID string")
_MOVED = schema_of("ParcelID string, UniqueID bigint")


def cleaned_schema(spark: SparkSession) -> T.StructType:
    """Schema of a cleaned property-sales table."""
    return cleaning.clean_property_sales(spark.createDataFrame([], PROPERTY_SALES)).schema


class CleanSalesTarget:
    """The cleaned sales table at ``path``, kept equal to a full clean of all received rows.

    Batches carry increasing integer ids; a UniqueID received again replaces
    its earlier row.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        # Received rows are keyed by (parcel, id) so a merge can read just the
        # parcels it touches; an id that moves parcel leaves a tombstone behind.
        self.received = VersionedTable(
            spark, f"{self.path}/received", PROPERTY_SALES, ["ParcelID", "UniqueID"]
        )
        self.cleaned = VersionedTable(
            spark, f"{self.path}/cleaned", cleaned_schema(spark), ["ParcelID", "UniqueID"]
        )

    @property
    def _finished_path(self) -> str:
        return f"{self.path}/finished"

    def finished(self) -> set[int]:
        """Ids of the batches merged completely (one small marker row each)."""
        try:
            markers = self.spark.read.schema(_FINISHED).parquet(self._finished_path)
        except AnalysisException as error:
            if not path_is_missing(error):
                raise
            return set()
        return {row.batch for row in markers.collect()}

    def merge(self, batch: DataFrame, batch_id: int) -> bool:
        """Merge one batch of raw sales; returns False when the batch was merged before.

        A merge stopped half way is redone from the start: every write replaces
        the folder of this batch's version, and the marker is written last.
        """
        if batch_id in self.finished():
            return False
        # The batch is stored once, as this version's received rows; the steps
        # below read that copy, whose real (small) size lets Spark broadcast it.
        rows = self.received.write_rows(
            cast_to_schema(batch.select(*PROPERTY_SALES.names), PROPERTY_SALES), batch_id
        )
        arriving = rows.select("UniqueID", F.col("ParcelID").alias("_new_parcel"))
        earlier = self.received.read(before=batch_id, within=arriving.select("UniqueID"))
        moved_folder = f"{self.path}/moved/batch_id={int(batch_id)}"
        earlier.join(arriving, "UniqueID").where(
            ~F.col("ParcelID").eqNullSafe(F.col("_new_parcel"))
        ).select("ParcelID", "UniqueID").write.mode("overwrite").parquet(moved_folder)
        moved = self.spark.read.schema(_MOVED).parquet(moved_folder)
        self.received.write_keys(batch_id, touched=moved)
        touched_folder = f"{self.path}/touched/batch_id={int(batch_id)}"
        rows.select("ParcelID").unionByName(moved.select("ParcelID")).distinct().write.mode(
            "overwrite"
        ).parquet(touched_folder)
        touched = self.spark.read.schema(_PARCEL).parquet(touched_folder)
        lacking_folder = f"{self.path}/lacking/batch_id={int(batch_id)}"
        self.received.read(within=touched).where(F.col("PropertyAddress").isNull()).select(
            "ParcelID", "UniqueID"
        ).distinct().write.mode("overwrite").parquet(lacking_folder)
        lacking = self.spark.read.schema(_MOVED).parquet(lacking_folder)
        key = F.struct("ParcelID", "UniqueID").alias("_key")
        earlier_lacking = lacking.select(key).join(rows.select(key), "_key", "left_anti").select("_key.*")
        changed = rows.unionByName(self.received.read(within=earlier_lacking))
        donors = self.received.read(within=lacking.select("ParcelID"))
        self.cleaned.write(
            cleaning.clean_property_sales(changed, peers=donors), batch_id, touched=moved
        )
        marker = self.spark.createDataFrame([(int(batch_id),)], _FINISHED)
        marker.write.mode("overwrite").parquet(f"{self._finished_path}/batch_id={int(batch_id)}")
        return True

    def read(self) -> DataFrame:
        """The cleaned table as of the last finished batch."""
        return self.cleaned.read()
