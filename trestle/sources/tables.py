"""Reading raw tables, writing results to new targets, staging and views.

Results never overwrite their input: every write goes to a fresh folder under
the session's shared work folder (``spark.checkpoint.dir``), which a cluster
must point at storage every executor can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trestle.sources.schemas import RAW_TABLES

_LOCAL_WORK_DIRS: dict[str, str] = {}


def table_path(root: str | os.PathLike, name: str) -> str:
    """Path of the Parquet file of table ``name`` under the folder ``root``."""
    return f"{os.fspath(root).rstrip('/')}/{name}.parquet"


def _raw_names(spark: SparkSession, path: str, schema: T.StructType) -> dict[str, str]:
    """The file's own spelling of each declared column, matched without surrounding blanks."""
    by_clean = {name.strip(): name for name in spark.read.parquet(path).columns}
    missing = [field.name for field in schema.fields if field.name not in by_clean]
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(missing)}")
    return by_clean


def read_raw(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table with a declared schema, stripping blanks from column names.

    A raw file may carry names such as ``"UniqueID "``. The file's own names are
    matched to the declared ones after stripping, read under their raw spelling
    with the declared types, then renamed to the stripped names.
    """
    by_clean = _raw_names(spark, path, schema)
    fields = [
        T.StructField(by_clean[field.name], field.dataType, True)
        for field in schema.fields
    ]
    df = spark.read.schema(T.StructType(fields)).parquet(path)
    return df.toDF(*[field.name for field in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the six raw tables from ``root`` with its declared schema."""
    return read_raw(spark, table_path(root, name), RAW_TABLES[name])


def work_dir(spark: SparkSession) -> str:
    """Shared work folder of the session.

    It is ``spark.checkpoint.dir`` when set. Without it, a local session gets a
    fresh private folder; a cluster session is refused, because a folder on one
    machine is not visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    if not (spark.conf.get("spark.master", None) or "").startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors before "
            "running jobs that write tables"
        )
    app = spark.conf.get("spark.app.id", None) or "local"
    if app not in _LOCAL_WORK_DIRS:
        _LOCAL_WORK_DIRS[app] = tempfile.mkdtemp(prefix="trestle-work-")
    return _LOCAL_WORK_DIRS[app]


def new_target(spark: SparkSession, label: str) -> str:
    """A folder path under the work folder that no earlier run has used."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def write_new_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a path that must not exist yet and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Match columns to ``schema`` by position and cast each to its declared type.

    This is how a typed table takes rows inserted by position.
    """
    if len(df.columns) != len(schema.fields):
        raise ValueError(
            f"{len(df.columns)} columns cannot fill a table of {len(schema.fields)}"
        )
    return df.select(
        *[
            F.col(f"`{src}`").cast(field.dataType).alias(field.name)
            for src, field in zip(df.columns, schema.fields)
        ]
    )


def stage_table(
    df: DataFrame, schema: T.StructType, name: str, path: str | None = None
) -> DataFrame:
    """Store ``df`` as a typed staging table called ``name`` and return it read back.

    An earlier staging table of that name is dropped first, so staging can be
    repeated. The rows are written once, so later readers see a snapshot rather
    than a re-run of the query that made them.
    """
    spark = df.sparkSession
    spark.catalog.dropTempView(name)
    target = path or new_target(spark, f"staging-{name}")
    typed = cast_to_schema(df, schema)
    typed.write.mode("errorifexists").parquet(target)
    spark.read.schema(schema).parquet(target).createOrReplaceTempView(name)
    return spark.table(name)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish ``df`` under a view name, replacing an older view, and read it back."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_statement(spark: SparkSession, path: str, schema: T.StructType) -> str:
    """SQL that reads what :func:`read_raw` reads, for use inside a stored view."""
    by_clean = _raw_names(spark, path, schema)
    fields = [
        f"CAST({_quoted(by_clean[field.name])} AS {field.dataType.simpleString()}) AS {_quoted(field.name)}"
        for field in schema.fields
    ]
    return f"SELECT {', '.join(fields)} FROM parquet.{_quoted(path)}"


def store_view(spark: SparkSession, name: str, statement: str) -> None:
    """Store ``statement`` in the catalog as view ``name``, replacing an older view of that name.

    Unlike :func:`publish_view`, the view outlives the session: any session that
    uses the same catalog reads it by name, and its rows are computed on each read.
    With a metastore that includes later applications. A session without one
    shares its catalog with the other sessions of its application only.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {_quoted(name)} AS {statement}")


def stream_path(path: str) -> str:
    """Glob under which a file stream finds table ``path``, be it one file or a folder.

    A stream refuses a plain path to a single file but takes a pattern, so the
    last letter stands in brackets. Nothing is looked up on the driver's disk,
    which may not hold the table.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def path_is_missing(error: Exception) -> bool:
    """Whether a read failed because nothing has been stored at its path yet."""
    return getattr(error, "getCondition", lambda: None)() == "PATH_NOT_FOUND"
