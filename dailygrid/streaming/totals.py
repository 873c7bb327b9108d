"""Daily units and the dense report, kept current from a stream of sales ingestions.

A running sum over a stream cannot retract a superseded version, and Spark
rejects a latest-version window chained into an aggregation on a stream.  So
each micro-batch is merged, with ``foreachBatch``, into a stored latest-version
state of the period's sales; the daily totals (and, for the report, the dense
priced report) are then rebuilt from that state and published as a new
version.  Every table is versioned by batch id:

* the merge is a maximum in the latest-version order, so a batch replayed after
  a failure changes nothing (no double counting);
* a batch whose outputs are already published is skipped on restart;
* Structured Streaming's checkpoint records which input files were consumed.

Only rows ordered within the period enter the state, so its size is bounded by
the period's sales, not by the whole feed.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dailygrid.operators.period import within_period
from dailygrid.operators.totals import daily_totals
from dailygrid.plans.incremental import merge_latest
from dailygrid.plans.publish import (
    _path,
    current_version,
    has_version,
    publish,
    published_versions,
    read_published,
    version_name,
)
from dailygrid.plans.report import daily_revenue
from dailygrid.schemas import DEFAULT_END, DEFAULT_START, SALES_SCHEMA


def _merge_batch(
    spark: SparkSession, batch: DataFrame, state_root: str, batch_id: int, start, end
) -> DataFrame:
    """Merge one micro-batch into the stored state (once) and return the state after it."""
    if not has_version(spark, state_root, version_name(batch_id + 1)):
        previous = published_versions(spark, state_root)
        state = (
            read_published(spark, state_root, previous[-1])
            if previous
            else spark.createDataFrame([], SALES_SCHEMA)
        )
        merged = merge_latest(state, within_period(batch, "orderdate_utc", start, end))
        publish(merged, state_root, version=version_name(batch_id + 1))
    return read_published(spark, state_root)


def stream_daily_totals(
    sales_stream: DataFrame,
    root: str,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
    products: DataFrame | None = None,
) -> str:
    """Run the stream to the end of its available input; return the folder of the results.

    ``root/state`` holds the latest versions, ``root/totals`` the units per SKU
    and day, and, when ``products`` is given, ``root/report`` the dense report,
    each published after every micro-batch.  A state that this run wrote is
    removed once a later one has replaced it and its results are published.
    """
    spark = sales_stream.sparkSession
    state_root, totals_root, report_root = (f"{root}/state", f"{root}/totals", f"{root}/report")

    replaced: list[str] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        name, before = version_name(batch_id + 1), current_version(spark, state_root)
        state = _merge_batch(spark, batch, state_root, batch_id, start, end)
        if not has_version(spark, totals_root, name):
            publish(daily_totals(state), totals_root, version=name)
        if products is not None and not has_version(spark, report_root, name):
            publish(daily_revenue(products, state, start, end), report_root, version=name)
        now = current_version(spark, state_root)
        if now != before:
            for version in replaced:
                fs, path = _path(spark, f"{state_root}/{version}")
                fs.delete(path, True)
            replaced[:] = [now]

    query = (
        sales_stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return root


def sales_file_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, files_per_batch: int = 1
) -> DataFrame:
    """A stream of sales rows from Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(SALES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def sales_table_stream(spark: SparkSession, table: str, files_per_batch: int = 100) -> DataFrame:
    """A stream over a stored sales table, which is one Parquet file or a folder of them."""
    fs, path = _path(spark, table)
    if fs.getFileStatus(path).isDirectory():
        return sales_file_stream(spark, table, files_per_batch=files_per_batch)
    return sales_file_stream(spark, path.getParent().toString(), path.getName(), files_per_batch)


def streamed_totals(spark: SparkSession, root: str) -> DataFrame:
    """The latest published daily totals of a stream run at ``root``."""
    return read_published(spark, f"{root}/totals")


def streamed_report(spark: SparkSession, root: str) -> DataFrame:
    """The latest published dense report of a stream run at ``root``."""
    return read_published(spark, f"{root}/report")
