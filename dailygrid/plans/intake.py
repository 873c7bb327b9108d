"""Jobs over CSV drops: verdicts, quarantine, loading stored tables and the CSV report jobs.

A *drop* maps each kind of file to its paths: ``{"product": paths, "sales": paths}``.
Input files are never moved or deleted: the quarantine is a written record of
the refused files and their bad values, and loaders read accepted files only.

Every job takes ``multi_line``: the kinds whose files may hold line ends inside fields,
by default all of them.  Spark reads such a file in one task; files of other kinds are
split, however large they are.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailygrid.plans.jobs import report_job, sql_report_job
from dailygrid.plans.publish import _path
from dailygrid.plans.report import daily_revenue
from dailygrid.schemas import DEFAULT_END, DEFAULT_START, PRODUCT_SCHEMA, SALES_SCHEMA
from dailygrid.sources.csv import (
    REQUIRED,
    complete_records,
    csv_headers,
    file_verdicts,
    parse_errors,
    read_csv_by_header,
    read_typed_csv,
    typed_fields,
)

Drop = dict[str, "str | Sequence[str]"]
KINDS = tuple(REQUIRED)


def _union(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def drop_verdicts(
    spark: SparkSession, drop: Drop, with_path: bool = False, multi_line: Collection[str] = KINDS
) -> DataFrame:
    """Per file of every kind: kind, records, bad values and whether it is accepted."""
    return _union(
        [file_verdicts(spark, paths, kind, with_path, kind in multi_line) for kind, paths in drop.items()]
    )


def accepted_paths(
    spark: SparkSession, paths: str | Sequence[str], kind: str, multi_line: Collection[str] = KINDS
) -> list[str]:
    """Paths of the files of ``kind`` with no rejected value."""
    verdicts = file_verdicts(spark, paths, kind, True, kind in multi_line).where("accepted")
    return sorted(r["file_path"] for r in verdicts.select("file_path").collect())


def accepted_records(
    spark: SparkSession, paths: str | Sequence[str], kind: str, multi_line: Collection[str] = KINDS
) -> DataFrame:
    """Typed table of ``kind`` from its accepted files; their verdicts are the only validation pass."""
    accepted = accepted_paths(spark, paths, kind, multi_line)
    raw = read_csv_by_header(spark, accepted, REQUIRED[kind], multi_line=kind in multi_line)
    return typed_fields(raw, kind).select(*REQUIRED[kind])


def drop_errors(
    spark: SparkSession, drop: Drop, with_path: bool = False, multi_line: Collection[str] = KINDS
) -> DataFrame:
    """Every rejected (source_file, field, value) of the drop, with the records carrying it.

    ``with_path`` adds ``file_path`` and ``kind``, which tell files of the same name apart.
    """
    frames = []
    for kind, paths in drop.items():
        raw = complete_records(spark, csv_headers(spark, paths), kind, kind in multi_line)
        errors = parse_errors(raw if with_path else raw.drop("file_path"), kind)
        frames.append(errors.withColumn("kind", F.lit(kind)) if with_path else errors)
    return _union(frames)


def quarantine(spark: SparkSession, drop: Drop, folder: str, multi_line: Collection[str] = KINDS) -> DataFrame:
    """Write the verdict and bad values of every rejected file to ``folder``; return them.

    A file is known by its kind and whole path, so files of the same name keep their own values.
    """
    verdicts = drop_verdicts(spark, drop, True, multi_line).where(~F.col("accepted"))
    rejected = verdicts.select("file_path", "kind", "source_file", "bad_values")
    errors = drop_errors(spark, drop, True, multi_line).drop("source_file")
    rejected.join(errors, ["file_path", "kind"], "left").write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def loaded_files(spark: SparkSession, table: str) -> set[str]:
    """Paths of the files already loaded into a table written by ``load_tables``."""
    fs, path = _path(spark, table)
    if not fs.exists(path):
        return set()
    return {
        unquote(status.getPath().getName().split("=", 1)[1])
        for status in fs.listStatus(path)
        if status.isDirectory() and status.getPath().getName().startswith("file_path=")
    }


def load_tables(
    spark: SparkSession, drop: Drop, root: str, multi_line: Collection[str] = KINDS
) -> dict[str, str]:
    """Load each kind's accepted files into a stored table under ``root``, each file once.

    A table is partitioned by ``file_path``.  Files already present are
    skipped, and writing replaces only the partitions of the files being loaded
    (dynamic partition overwrite), so loading a file again adds nothing and a
    restart after a stop resumes with the files not yet loaded.
    """
    tables = {}
    for kind, paths in drop.items():
        table = f"{root.rstrip('/')}/{kind}"
        done = loaded_files(spark, table)
        todo = [p for p in accepted_paths(spark, paths, kind, multi_line) if p not in done]
        if todo:
            raw = read_csv_by_header(spark, todo, REQUIRED[kind], True, kind in multi_line)
            (
                typed_fields(raw, kind)
                .select(*REQUIRED[kind], "file_path")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("file_path")
                .parquet(table)
            )
        tables[kind] = table
    return tables


def read_loaded(spark: SparkSession, table: str, kind: str) -> DataFrame:
    """A stored table written by ``load_tables``, in its declared columns."""
    schema = PRODUCT_SCHEMA if kind == "product" else SALES_SCHEMA
    if not loaded_files(spark, table):  # no file of the kind was accepted yet
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table).select(*REQUIRED[kind])


def accepted_revenue(
    spark: SparkSession,
    drop: Drop,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
    multi_line: Collection[str] = KINDS,
) -> DataFrame:
    """The daily revenue report over the accepted product and sales files only."""
    products = accepted_records(spark, drop["product"], "product", multi_line)
    sales = accepted_records(spark, drop["sales"], "sales", multi_line)
    return daily_revenue(products, sales, start, end)


def csv_report_job(
    spark: SparkSession,
    product_paths: str | Sequence[str],
    sales_paths: str | Sequence[str],
    root: str,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
    built_at: datetime | str | None = None,
    table: str | None = None,
    multi_line: Collection[str] = KINDS,
) -> int:
    """Read product then sales CSV files, validate every value, build, stamp and publish.

    Both reads validate every record (in and out of the period) before the
    write starts; the first bad value or missing column fails the job naming
    file, field and value, and nothing is written.  Returns the rows written.
    """
    products = read_typed_csv(spark, product_paths, "product", "product" in multi_line)
    sales = read_typed_csv(spark, sales_paths, "sales", "sales" in multi_line)
    return report_job(products, sales, root, start, end, built_at, table)


def dual_build(
    spark: SparkSession,
    drop: Drop,
    tables_root: str,
    report_root: str,
    built_at: datetime | str | None = None,
    multi_line: Collection[str] = KINDS,
) -> tuple[str, str]:
    """Store the accepted drops as tables, publish the SQL build, then the CSV build over it.

    Returns the versions (SQL build, CSV build) of the table at ``report_root``.
    """
    from dailygrid.plans.publish import published_versions

    tables = load_tables(spark, drop, tables_root, multi_line)
    products = read_loaded(spark, tables["product"], "product")
    sales = read_loaded(spark, tables["sales"], "sales")
    sql_report_job(spark, products, sales, report_root, built_at=built_at)
    sql_version = published_versions(spark, report_root)[-1]
    csv_report_job(
        spark,
        accepted_paths(spark, drop["product"], "product", multi_line),
        accepted_paths(spark, drop["sales"], "sales", multi_line),
        report_root,
        built_at=built_at,
        multi_line=multi_line,
    )
    csv_version = published_versions(spark, report_root)[-1]
    return sql_version, csv_version
