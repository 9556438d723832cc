"""A table kept current by upserts, stored as numbered versions on shared storage.

Each write stores the new rows of some keys as version ``v`` in its own folder
``version=v``; writing the same version again replaces that folder, so a batch
that is replayed after a failure leaves the table as one clean run would. A
reader sees, for every key, the rows of the highest version that wrote that key.
All rows of a key are replaced together, so a key may own several rows, and a
version may also state that a key now has no rows at all.

A long-lived table is compacted from time to time: the current rows are written
once as a base snapshot of version ``v``, and from then on readers take the
base plus the versions after it, pruning the older version folders by their
partition value instead of scanning them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from trestle.sources.tables import path_is_missing

VERSION = "version"
_KEY = "_upsert_key"
_BASE_MARK = T.StructType([T.StructField("folder", T.StringType(), True)])


class VersionedTable:
    """Upsert target at ``path`` whose rows are replaced per value of ``keys``.

    ``schema`` is the schema of the rows; key columns must be part of it. NULL
    key values are matched like any other value.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)

    @property
    def _rows_path(self) -> str:
        return f"{self.path}/rows"

    @property
    def _keys_path(self) -> str:
        return f"{self.path}/keys"

    @property
    def _key_schema(self) -> T.StructType:
        return T.StructType([self.schema[k] for k in self.keys])

    def _store(self, rows: DataFrame, rows_folder: str, keys_folder: str, touched: DataFrame | None) -> None:
        # Rows go first: until the key index names this version, readers ignore
        # its rows, so a write stopped half way is invisible. The keys are read
        # back from the stored rows, so the plan that made them runs once.
        rows.write.mode("overwrite").parquet(rows_folder)
        keys = self.spark.read.schema(self.schema).parquet(rows_folder).select(*self.keys)
        if touched is not None:
            keys = keys.unionByName(touched.select(*self.keys))
        keys.distinct().write.mode("overwrite").parquet(keys_folder)

    def write(self, rows: DataFrame, version: int, touched: DataFrame | None = None) -> None:
        """Store ``rows`` as ``version``; their keys, plus those of ``touched``, are replaced.

        ``touched`` lists keys (in columns named like ``keys``) whose rows are
        all replaced by this version even if ``rows`` has none for them.
        """
        self.write_rows(rows, version)
        self.write_keys(version, touched)

    def write_rows(self, rows: DataFrame, version: int) -> DataFrame:
        """First half of :meth:`write`: store the rows of ``version`` and return them read back.

        They stay invisible to readers until :meth:`write_keys` names the version.
        """
        folder = f"{self._rows_path}/{VERSION}={int(version)}"
        rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.mode(
            "overwrite"
        ).parquet(folder)
        return self.spark.read.schema(self.schema).parquet(folder)

    def write_keys(self, version: int, touched: DataFrame | None = None) -> None:
        """Second half of :meth:`write`: publish ``version`` for its rows' keys and ``touched``."""
        keys = self.spark.read.schema(self.schema).parquet(
            f"{self._rows_path}/{VERSION}={int(version)}"
        ).select(*self.keys)
        if touched is not None:
            keys = keys.unionByName(touched.select(*self.keys))
        keys.distinct().write.mode("overwrite").parquet(f"{self._keys_path}/{VERSION}={int(version)}")

    def compact(self, version: int) -> None:
        """Write the current rows as the base snapshot of ``version``.

        ``version`` must be the latest version written. Every attempt writes to a
        folder of its own, which counts only once the completion mark names it.
        So a stopped compaction changes nothing, and one that is repeated after
        it was completed returns at once.
        """
        latest = self._latest_base()
        if latest is not None and latest[0] >= version:
            return
        folder = f"{self.path}/base/{uuid.uuid4().hex}"
        self._store(self.read(), f"{folder}/rows", f"{folder}/keys", None)
        self.spark.createDataFrame([(folder,)], _BASE_MARK).write.mode("overwrite").parquet(
            f"{self._marks_path}/{VERSION}={int(version)}"
        )

    @property
    def _marks_path(self) -> str:
        return f"{self.path}/base_done"

    def _latest_base(self) -> tuple[int, str] | None:
        """Version and folder of the latest snapshot that was completed."""
        marks = self._read(self._marks_path, _BASE_MARK)
        if marks is None:
            return None
        latest = marks.agg(F.max(F.struct(VERSION, "folder")).alias("latest")).head().latest
        return None if latest is None else (int(latest[VERSION]), latest.folder)

    def _read(self, path: str, schema: T.StructType) -> DataFrame | None:
        full = T.StructType(schema.fields + [T.StructField(VERSION, T.LongType(), True)])
        try:
            return self.spark.read.schema(full).parquet(path)
        except AnalysisException as error:
            if not path_is_missing(error):
                raise
            return None

    def _read_plain(self, path: str, schema: T.StructType, version: int) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path).withColumn(
            VERSION, F.lit(int(version)).cast("long")
        )

    def read(self, before: int | None = None, within: DataFrame | None = None) -> DataFrame:
        """The current rows: for each key, those of the latest version that wrote it.

        With ``before``, the table as it stood before that version was written.
        With ``within``, only keys matching one of its rows on its columns (a
        subset of the key columns, NULLs equal) are read; the restriction is a
        semi-join applied before the latest version of each key is found, so
        the work follows the size of ``within``, not of the table's history.
        """
        rows = self._read(self._rows_path, self.schema)
        keys = self._read(self._keys_path, self._key_schema)
        if rows is None or keys is None:
            return self.spark.createDataFrame([], self.schema)
        if before is not None:
            rows = rows.where(F.col(VERSION) < F.lit(int(before)))
            keys = keys.where(F.col(VERSION) < F.lit(int(before)))
        latest_base = self._latest_base()
        if latest_base is not None and (before is None or latest_base[0] < before):
            base, folder = latest_base
            rows = rows.where(F.col(VERSION) > F.lit(base)).unionByName(
                self._read_plain(f"{folder}/rows", self.schema, base)
            )
            keys = keys.where(F.col(VERSION) > F.lit(base)).unionByName(
                self._read_plain(f"{folder}/keys", self._key_schema, base)
            )
        if within is not None:
            rows = _restrict(rows, within)
            keys = _restrict(keys, within)
        latest = keys.groupBy(F.struct(*self.keys).alias(_KEY)).agg(F.max(VERSION).alias(VERSION))
        tagged = rows.withColumn(_KEY, F.struct(*self.keys))
        return tagged.join(latest, [_KEY, VERSION]).select(*self.schema.names)

    def versions(self) -> list[int]:
        """Versions written so far, from the key index (a small table)."""
        keys = self._read(self._keys_path, self._key_schema)
        if keys is None:
            return []
        return sorted(r[0] for r in keys.select(VERSION).distinct().collect())


def _restrict(df: DataFrame, within: DataFrame) -> DataFrame:
    columns = within.columns
    wanted = within.select(F.struct(*columns).alias("_within"))
    return df.withColumn("_within", F.struct(*columns)).join(wanted, "_within", "left_semi").drop(
        "_within"
    )
