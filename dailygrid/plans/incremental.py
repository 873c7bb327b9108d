"""Keeping a latest-version sales table current as ingestion days come in, and replaying that history.

An ingestion batch is the rows of one calendar day of ``insert_timestamp_utc``; rows without a
stamp form a last batch.  Merging a batch keeps, per natural key, the higher of
the stored row and the batch's best row in the latest-version order.  That merge
is a maximum, so re-applying a batch changes nothing and the order of application
does not change the end state, which equals the latest versions of the whole feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailygrid.operators.versions import latest_per_key
from dailygrid.plans.publish import current_version, publish, read_published
from dailygrid.schemas import NATURAL_KEY, SALES_COLUMNS, SALES_SCHEMA

KEY = list(NATURAL_KEY)
STORED_SCHEMA = T.StructType(
    [*SALES_SCHEMA.fields, T.StructField("merged_day", T.DateType()), T.StructField("merged_rows", T.LongType())]
)


def ingest_day(ts: str = "insert_timestamp_utc") -> Column:
    return F.to_date(F.col(ts))


def merge_latest(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The target with the batch merged in: per key, the higher row in the latest-version order."""
    return latest_per_key(target.select(*SALES_COLUMNS).unionByName(batch.select(*SALES_COLUMNS)))


def ingestion_batches(sales: DataFrame) -> list:
    """The ingestion days of the feed in application order, NULL (no stamp) last.

    One value per calendar day, so the list is bounded by the span of the feed.
    """
    days = sales.select(ingest_day().alias("d")).distinct().collect()
    return sorted((r["d"] for r in days), key=lambda d: (d is None, d))


def _current(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the table at ``root``: sales, and one row for each merged day with its number of rows."""
    if current_version(spark, root) is None:
        return spark.createDataFrame([], STORED_SCHEMA)
    return read_published(spark, root)


def applied_batches(spark: SparkSession, root: str) -> dict:
    """The ingestion days merged into the table at ``root``, with their row counts."""
    merged = _current(spark, root).where("merged_rows is not null")
    return {r["merged_day"]: r["merged_rows"] for r in merged.select("merged_day", "merged_rows").collect()}


def read_target(spark: SparkSession, root: str) -> DataFrame:
    """The latest-version table kept by ``apply_batches``, in the sales columns."""
    return _current(spark, root).where("merged_rows is null").select(*SALES_COLUMNS)


def apply_batches(spark: SparkSession, sales: DataFrame, root: str) -> DataFrame:
    """Merge the ingestion days that are new or have grown into the latest-version table at ``root``.

    All of them are merged in one aggregation.  The table and the record of its days are published as
    one version, so they change in one step, or not at all if the job stops.  A run without new days
    writes nothing.  A day that is merged again changes nothing, as the merge is a maximum.
    """
    applied = applied_batches(spark, root)
    counts = {r["day"]: r["count"] for r in sales.groupBy(ingest_day().alias("day")).count().collect()}
    due = [day for day, rows in counts.items() if applied.get(day) != rows]
    if due:
        days = [day for day in due if day is not None]
        wanted = ingest_day().isin(days) if len(days) == len(due) else ingest_day().isNull() | ingest_day().isin(days)
        merged = merge_latest(read_target(spark, root), sales.where(wanted))
        record = spark.createDataFrame(list((applied | counts).items()), "merged_day date, merged_rows long")
        publish(merged.unionByName(record, allowMissingColumns=True), root)
    return read_target(spark, root)


def _rank(ts: str = "insert_timestamp_utc", sales: str = "sales") -> Column:
    # Spark compares struct fields with NULL lowest: the latest-version order.
    return F.struct(F.col(ts).alias("ts"), F.col(sales).alias("sales"))


def ingestion_day_replay(sales: DataFrame) -> DataFrame:
    """Per ingestion day: rows, and keys it inserted, replaced or left alone.

    Dealing rows by key first serves both the grouping and the window.

    Computed in one pass instead of replaying: per key and day the batch's best
    row; a running maximum over the key's earlier days is the state that batch
    met.  A key is new without earlier state, replaced when the batch's best
    ranks strictly higher, kept otherwise.
    """
    per_batch = sales.repartition(*KEY).groupBy(*KEY, ingest_day().alias("ingest_day")).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(_rank()).alias("_best")
    )
    earlier = (
        Window.partitionBy(*KEY)
        .orderBy(F.col("ingest_day").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    judged = per_batch.withColumn("_state", F.max("_best").over(earlier))
    return judged.groupBy("ingest_day").agg(
        F.sum("_rows").alias("rows"),
        F.count_if(F.col("_state").isNull()).alias("new_keys"),
        F.count_if(F.col("_state").isNotNull() & (F.col("_best") > F.col("_state"))).alias(
            "replaced_keys"
        ),
        F.count_if(F.col("_state").isNotNull() & (F.col("_best") <= F.col("_state"))).alias(
            "kept_keys"
        ),
    )
