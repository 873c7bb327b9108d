"""New, corrected and late sales per ingestion day, followed from the ingestion stream."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailygrid.functions.dates import as_date_column
from dailygrid.operators.period import within_period
from dailygrid.plans.incremental import ingest_day
from dailygrid.plans.publish import has_version, publish, published_versions, version_name
from dailygrid.schemas import DEFAULT_END, DEFAULT_START, NATURAL_KEY


def _day_versions(sales: DataFrame) -> DataFrame:
    """Per sale and ingestion day, the latest version that arrived on that day."""
    best = F.max(F.struct("insert_timestamp_utc", "sales")).alias("best")
    return sales.groupBy(*NATURAL_KEY, ingest_day().alias("ingest_day")).agg(best)


def arrivals(day_versions: DataFrame, end: date | str = DEFAULT_END) -> DataFrame:
    """Per ingestion day: sales seen for the first time, and earlier ones whose units changed.

    late tells whether the day is after the period's ``end``.  Rows without a stamp form the last
    day, NULL, which isn't late.
    """
    by_day = Window.partitionBy(*NATURAL_KEY).orderBy(F.col("ingest_day").asc_nulls_last())
    once = day_versions.groupBy(*NATURAL_KEY, "ingest_day").agg(F.max("best").alias("best"))
    states = once.select(
        "ingest_day",
        F.max("best").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.max("best").over(by_day.rowsBetween(Window.unboundedPreceding, 0)).alias("after"),
    )
    changed = F.col("before").isNotNull() & ~F.col("after.sales").eqNullSafe(F.col("before.sales"))
    return states.groupBy("ingest_day").agg(
        F.count_if(F.col("before").isNull()).alias("new_sales"), F.count_if(changed).alias("corrected_sales")
    ).withColumn("late", F.coalesce(F.col("ingest_day") > as_date_column(end), F.lit(False)))


def stream_arrivals(
    sales_stream: DataFrame, root: str, start: date | str = DEFAULT_START, end: date | str = DEFAULT_END
) -> str:
    """Run the stream to the end of its input; ``root/arrivals`` has the counts after each micro-batch.

    A micro-batch adds its own latest versions per sale and day to ``root/versions``, under its batch
    id, and nothing stored before is rewritten.  Counts are taken over maxima, so they don't depend on
    the order of rows or batches, and a batch that runs again after a stop changes nothing.
    """
    spark = sales_stream.sparkSession
    versions_root, counts_root = f"{root}/versions", f"{root}/arrivals"

    def apply(batch: DataFrame, batch_id: int) -> None:
        name = version_name(batch_id + 1)
        if not has_version(spark, versions_root, name):
            publish(_day_versions(within_period(batch, "orderdate_utc", start, end)), versions_root, version=name)
        if not has_version(spark, counts_root, name):
            stored = [f"{versions_root}/{v}" for v in published_versions(spark, versions_root)]
            publish(arrivals(spark.read.parquet(*stored), end), counts_root, version=name)

    query = (
        sales_stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return root


# Reference statement in DuckDB SQL over the stored tables, for January 2025.
ARRIVALS_SQL = """
WITH per_day AS (
    SELECT sku_id, order_id, orderdate_utc, CAST(insert_timestamp_utc AS DATE) AS ingest_day,
           -- NULL ranks lowest in both parts of the latest-version order.
           MAX([COALESCE(epoch_us(insert_timestamp_utc), -9223372036854775807),
                COALESCE(sales, -9223372036854775807)]) AS best
    FROM sales_feed WHERE orderdate_utc BETWEEN DATE '2025-01-01' AND DATE '2025-01-31' GROUP BY ALL),
states AS (
    SELECT ingest_day,
           MAX(best) OVER (PARTITION BY sku_id, order_id, orderdate_utc ORDER BY ingest_day ASC NULLS LAST
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
           MAX(best) OVER (PARTITION BY sku_id, order_id, orderdate_utc ORDER BY ingest_day ASC NULLS LAST
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after
    FROM per_day)
SELECT ingest_day, COUNT(*) FILTER (WHERE before IS NULL) AS new_sales,
       COUNT(*) FILTER (WHERE before[2] <> after[2]) AS corrected_sales,
       COALESCE(ingest_day > DATE '2025-01-31', FALSE) AS late
FROM states GROUP BY ingest_day
"""
