"""Atomic, idempotent publishing of a report as a versioned table.

A published table is a folder of versions.  Each publish writes a complete new
version folder with Spark's file committer, which creates the ``_SUCCESS``
marker only after every task's files are in place.  Readers take the newest
version that has the marker, so they see the whole old table or the whole new
one, never a mix, and a publish that fails at any point leaves the previous
version as the current one.  Old versions are kept for readers still scanning
them; retention is left to the operator.

When a catalog name is given, a view of that name reads the newest version.  Each
publish replaces the view in one catalog operation, also when the columns change, so
SQL readers follow the same switch and never find the name missing.

File-system calls go through Hadoop's ``FileSystem`` API of the session, so the
same code works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"
VERSION_PREFIX = "version="


def _path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(location)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def build_time_now() -> datetime:
    """The current UTC wall-clock time, the default build stamp."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def build_time_column(built_at: datetime | str) -> Column:
    """A build time as a ``timestamp_ntz`` literal, independent of the session time zone."""
    text = built_at.isoformat(sep=" ") if isinstance(built_at, datetime) else built_at
    return F.lit(text).cast("timestamp_ntz")


def stamp(df: DataFrame, built_at: datetime | str | None = None) -> DataFrame:
    """Append one build time to every row as ``insert_timestamp_utc``, the last column."""
    when = build_time_now() if built_at is None else built_at
    return df.withColumn("insert_timestamp_utc", build_time_column(when))


def published_versions(spark: SparkSession, root: str) -> list[str]:
    """Complete versions of the table at ``root``, oldest first."""
    fs, root_path = _path(spark, root)
    if not fs.exists(root_path):
        return []
    versions = []
    for status in fs.listStatus(root_path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(status.getPath().suffix(f"/{SUCCESS_MARKER}")):
                versions.append(name)
    return sorted(versions)


def has_version(spark: SparkSession, root: str, name: str) -> bool:
    """Whether a version of that name, or a retry of it, is complete."""
    return any(v.split("-")[0] == name for v in published_versions(spark, root))


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = published_versions(spark, root)
    return versions[-1] if versions else None


def read_published(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """The current (or a given) complete version of the table at ``root``."""
    chosen = version or current_version(spark, root)
    if chosen is None:
        raise FileNotFoundError(f"{root}: no published version")
    return spark.read.parquet(f"{root.rstrip('/')}/{chosen}")


def version_name(sequence: int) -> str:
    """Name of the version with a given sequence number (a batch id, for example)."""
    return f"{VERSION_PREFIX}{sequence:020d}"


def publish(
    df: DataFrame, root: str, table: str | None = None, version: str | None = None
) -> int:
    """Write ``df`` as a new version of the table at ``root``; return the rows written.

    The row count is observed on the write itself, so the data is produced
    once.  If the write fails, the version folder this call created is removed
    and the error is raised; the previous version stays current.  ``version``
    names the version explicitly (see ``version_name``); by default it is the
    current time, so later publishes sort later.  Versions are listed by name,
    and a retried version gets a suffix that sorts right after its name.
    """
    spark = df.sparkSession
    version = version or version_name(time.time_ns())
    location = f"{root.rstrip('/')}/{version}"
    fs, path = _path(spark, location)
    if fs.exists(path):
        # An unfinished attempt of an earlier run holds this name: write beside it.
        location = f"{location}-{uuid.uuid4().hex[:8]}"
    observation = Observation(f"rows_written_{uuid.uuid4().hex[:8]}")
    counted = df.observe(observation, F.count(F.lit(1)).alias("rows"))
    try:
        counted.write.mode("errorifexists").parquet(location)
    except Exception:
        fs, path = _path(spark, location)
        if fs.exists(path):
            fs.delete(path, True)
        raise
    fs, path = _path(spark, location)
    if not fs.exists(path.suffix(f"/{SUCCESS_MARKER}")):
        raise RuntimeError(
            f"{location}: the committer wrote no {SUCCESS_MARKER} marker; "
            "enable mapreduce.fileoutputcommitter.marksuccessfuljobs"
        )
    if table is not None:
        _point_catalog_table(spark, table, location)
    return int(observation.get["rows"])


def _point_catalog_table(spark: SparkSession, table: str, location: str) -> None:
    """Let ``table`` read ``location``, in one catalog operation.

    The name belongs to a view.  A table that has it already is kept and repointed, but can't
    change its columns.
    """
    if spark.catalog.tableExists(table) and spark.catalog.getTable(table).tableType != "VIEW":
        if spark.table(table).schema != spark.read.parquet(location).schema:
            raise ValueError(f"{table} is a stored table with other columns; drop it, and a view takes its place")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.sql(f"REFRESH TABLE {table}")
        return
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM parquet.`{location}`")


def replace_from_query(
    spark: SparkSession, query: str, root: str, table: str | None = None, **frames: DataFrame
) -> int:
    """Replace the table at ``root`` with the result of a SQL query, whether or not it exists.

    The earlier version is superseded only once the new one is complete.
    """
    return publish(spark.sql(query, **frames), root, table)
