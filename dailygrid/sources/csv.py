"""Strict CSV intake: bind columns by each file's header, type every value, judge every file.

Spark's CSV reader binds an explicit schema by *position*, and with many files
it takes the column names from the first file only.  Files whose columns come in
another order would be read silently wrong.  So reading happens in two steps:

1. **Header discovery.**  The first line of every file is read with the text
   source (one tiny row per file survives a partial aggregation), and files are
   grouped by header layout.  Files without a header, or missing a required
   column, are found here.
2. **Per-layout scans.**  Each layout (normally one or two) is read with the
   native CSV reader over its files, header skipped, fields selected by their
   position in that layout, and the scans are unioned by name.

Values stay raw text until strict typing (``dailygrid.functions.parsing``)
flags every value that breaks the rules; nothing is coerced.  By default quoted
newlines survive, which keeps each file in one task, so parallelism comes from the
number of files.  For large files known to have no newline inside a field, pass
``multi_line=False``: Spark then splits each file over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailygrid.functions.parsing import (
    strict_date,
    strict_double,
    strict_long,
    strict_utc_timestamp,
)
from dailygrid.schemas import PRODUCT_COLUMNS, SALES_COLUMNS

Parser = Callable[[Column], tuple[Column, Column]]

# Checked fields of each kind of file and their strict parsers; other fields are free text.
PARSERS: dict[str, dict[str, Parser]] = {
    "product": {
        "sku_id": strict_long,
        "price": strict_double,
        "insert_timestamp_utc": strict_utc_timestamp,
    },
    "sales": {
        "sku_id": strict_long,
        "sales": strict_long,
        "orderdate_utc": strict_date,
        "insert_timestamp_utc": strict_utc_timestamp,
    },
}
REQUIRED: dict[str, tuple[str, ...]] = {"product": PRODUCT_COLUMNS, "sales": SALES_COLUMNS}

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _as_list(paths: str | Sequence[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def list_files(spark: SparkSession, paths: Sequence[str], only_empty: bool = False) -> list[tuple[str, str]]:
    """(path, name) of every visible file under ``paths``, as Spark's file index lists them.

    Listed with Hadoop's ``FileSystem`` (as Spark's own file index does), so that
    empty files, which file sources skip, are listed too.  A missing path
    raises ``FileNotFoundError``.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for location in paths:
        path = jvm.org.apache.hadoop.fs.Path(location)
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            raise FileNotFoundError(f"{location}: no such file or folder")
        for status in fs.listStatus(path):
            if only_empty and status.getLen():
                continue
            name = status.getPath().getName()
            if status.isFile() and not name.startswith((".", "_")):
                found.append((fs.makeQualified(status.getPath()).toString(), name))
    return sorted(found)


def decoded(location: Column) -> Column:
    """A path or name from a file's metadata, which is URL-encoded, as file systems list it."""
    return F.url_decode(F.replace(location, F.lit("+"), F.lit("%2B")))


def csv_headers(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per file: ``file_path``, ``source_file`` (its name) and ``header`` (column names).

    ``header`` is NULL for an empty file.  The first line comes from the text
    source, where the split starting at byte 0 of a file holds its header as
    its first row.  The files are looked at once: the result is a small local
    table with a row for each file, like Spark's own file index.
    """
    paths = _as_list(paths)
    files = spark.createDataFrame(list_files(spark, paths), "file_path string, source_file string")
    lines = spark.read.text(paths).select(
        decoded(F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        "value",
        F.monotonically_increasing_id().alias("_line"),
    )
    first_lines = (
        lines.where(F.col("_block") == 0)
        .groupBy("file_path")
        .agg(F.min_by("value", "_line").alias("_first"))
    )
    # Header names: a leading byte-order mark and surrounding quotes are not part of a name.
    # A comma separates names only where an even number of quotes follows it.
    names = F.split(F.regexp_replace(F.col("_first"), "^\ufeff", ""), ',(?=(?:[^"]*"[^"]*")*[^"]*$)')
    header = F.transform(names, lambda n: F.replace(F.regexp_replace(n, '^"|"$', ""), F.lit('""'), F.lit('"')))
    found = files.join(first_lines, "file_path", "left").select(
        "file_path", "source_file", F.when(F.col("_first").isNotNull(), header).alias("header")
    )
    return spark.createDataFrame(found.collect(), found.schema)


def missing_columns(headers: DataFrame, required: Sequence[str]) -> DataFrame:
    """Files lacking any required column, with the missing names."""
    wanted = F.array(*[F.lit(c) for c in required])
    missing = F.array_except(wanted, F.coalesce(F.col("header"), F.array().cast("array<string>")))
    return headers.select("file_path", "source_file", missing.alias("missing")).where(
        F.size("missing") > 0
    )


def _raise_missing(headers: DataFrame, required: Sequence[str]) -> None:
    offending = missing_columns(headers, required).collect()
    if offending:
        details = "; ".join(
            f"{r['source_file']}: missing columns {', '.join(r['missing'])}" for r in offending
        )
        raise ValueError(f"CSV header check failed: {details}")


def _read_layouts(
    spark: SparkSession, headers: DataFrame, required: Sequence[str], multi_line: bool
) -> DataFrame:
    """Union of one native CSV scan per header layout, required fields as raw text."""
    layouts = (
        headers.where(F.col("header").isNotNull())
        .groupBy("header")
        .agg(F.collect_list("file_path").alias("files"))
        .collect()
    )
    frames = []
    for layout in layouts:
        names = list(layout["header"])
        positional = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
        scanned = (
            spark.read.options(**CSV_OPTIONS, multiLine=multi_line)
            .option("enforceSchema", "true")
            .schema(positional)
            .csv(list(layout["files"]))
        )
        # A CSV field cannot tell empty text from NULL; both are empty text here.
        frames.append(
            scanned.select(
                decoded(F.col("_metadata.file_path")).alias("file_path"),
                decoded(F.col("_metadata.file_name")).alias("source_file"),
                *[
                    F.coalesce(F.col(f"_c{names.index(c)}"), F.lit("")).alias(c)
                    for c in required
                ],
            )
        )
    if not frames:
        schema = T.StructType(
            [T.StructField("file_path", T.StringType()), T.StructField("source_file", T.StringType())]
            + [T.StructField(c, T.StringType()) for c in required]
        )
        return spark.createDataFrame([], schema)
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def complete_records(spark: SparkSession, headers: DataFrame, kind: str, multi_line: bool = True) -> DataFrame:
    """Raw records, with ``file_path``, of the files that have every required column of ``kind``."""
    missing = missing_columns(headers, REQUIRED[kind])
    complete = headers.join(missing, ["file_path", "source_file"], "left_anti")
    return _read_layouts(spark, complete, REQUIRED[kind], multi_line)


def read_csv_by_header(
    spark: SparkSession,
    paths: str | Sequence[str],
    required: Sequence[str],
    with_path: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Raw text of the required columns of every record, bound by each file's header.

    ``source_file`` names the record's file; `with_path` adds its whole ``file_path``.

    Any column order is accepted and extra columns are ignored.  A missing file
    raises ``FileNotFoundError``; a file without some required column raises
    ``ValueError`` naming the file and every missing column.
    """
    headers = csv_headers(spark, paths)
    _raise_missing(headers, required)
    records = _read_layouts(spark, headers, required, multi_line)
    return records if with_path else records.drop("file_path")


def typed_fields(raw: DataFrame, kind: str) -> DataFrame:
    """Parse the checked fields of ``kind``; adds ``_bad_values``, the count of rejected fields."""
    parsers = PARSERS[kind]
    columns, bad_flags = [], []
    for name in REQUIRED[kind]:
        if name in parsers:
            value, bad = parsers[name](F.col(name))
            columns.append(value.alias(name))
            bad_flags.append(bad.cast("int"))
        else:
            columns.append(F.col(name))
    bad_values = F.lit(0)
    for flag in bad_flags:
        bad_values = bad_values + flag
    names = [c for c in ("file_path", "source_file") if c in raw.columns]
    return raw.select(*names, *columns, bad_values.alias("_bad_values"))


def parse_errors(raw: DataFrame, kind: str) -> DataFrame:
    """One row per distinct rejected (source_file, field, value), with the records carrying it.

    If `raw` has ``file_path``, files of the same name are told apart by it.  Only rows with a rejected field are exploded into per-field rows.
    """
    checks = [
        F.struct(
            F.lit(name).alias("field"),
            F.col(name).alias("value"),
            parser(F.col(name))[1].alias("bad"),
        )
        for name, parser in PARSERS[kind].items()
    ]
    names = [c for c in ("file_path", "source_file") if c in raw.columns]
    flagged = raw.select(*names, F.filter(F.array(*checks), lambda c: c["bad"]).alias("_bad"))
    return (
        flagged.where(F.size("_bad") > 0)
        .select(*names, F.explode("_bad").alias("b"))
        .groupBy(*names, F.col("b.field").alias("field"), F.col("b.value").alias("value"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def _raise_first_error(errors: DataFrame) -> None:
    first = errors.limit(1).collect()
    if first:
        row = first[0]
        raise ValueError(
            f"{row['source_file']}: field {row['field']} has invalid value {row['value']!r}"
        )


def read_typed_csv(
    spark: SparkSession, paths: str | Sequence[str], kind: str, multi_line: bool = True
) -> DataFrame:
    """Typed table of ``kind`` from CSV files, after a validation pass over every record.

    The first rejected value found fails the read, naming file, field and value.
    """
    raw = read_csv_by_header(spark, paths, REQUIRED[kind], multi_line=multi_line)
    _raise_first_error(parse_errors(raw, kind))
    return typed_fields(raw, kind).select(*REQUIRED[kind])


def read_products_csv(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = True) -> DataFrame:
    """Typed product table: sku_id, sku_description, price, insert_timestamp_utc."""
    return read_typed_csv(spark, paths, "product", multi_line)


def read_sales_csv(spark: SparkSession, paths: str | Sequence[str], multi_line: bool = True) -> DataFrame:
    """Typed sales table: sku_id, order_id, sales, orderdate_utc, insert_timestamp_utc."""
    return read_typed_csv(spark, paths, "sales", multi_line)


def file_verdicts(
    spark: SparkSession,
    paths: str | Sequence[str],
    kind: str,
    with_path: bool = False,
    multi_line: bool = True,
) -> DataFrame:
    """Per file: kind, data records, rejected values and whether the file is accepted.

    Files of the same name in different folders are judged separately; `with_path` adds `file_path`.

    A file missing a required column counts each missing column as a rejected
    value; an empty file has no records and is rejected for its missing header.
    """
    required = REQUIRED[kind]
    headers = csv_headers(spark, paths)
    raw = complete_records(spark, headers, kind, multi_line)
    per_file = typed_fields(raw, kind).groupBy("file_path").agg(
        F.count(F.lit(1)).alias("records"), F.sum("_bad_values").alias("_values_bad")
    )
    missing = missing_columns(headers, required).select(
        "file_path", F.size("missing").cast("bigint").alias("_missing")
    )
    bad = F.coalesce(F.col("_values_bad"), F.lit(0)) + F.coalesce(F.col("_missing"), F.lit(0))
    return (
        headers.select("file_path", "source_file")
        .join(per_file, "file_path", "left")
        .join(missing, "file_path", "left")
        .select(
            *(["file_path"] if with_path else []),
            "source_file",
            F.lit(kind).alias("kind"),
            F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
            bad.cast("bigint").alias("bad_values"),
            (bad == 0).alias("accepted"),
        )
    )
