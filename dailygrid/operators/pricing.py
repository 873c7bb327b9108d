"""Pricing, the reporting projection and the reading order of the report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailygrid.schemas import REPORT_COLUMNS


def priced_measure(df: DataFrame, price: str = "price", measure: str = "sales") -> DataFrame:
    """Add ``revenue = price * measure``: one unrounded double multiplication.

    A NULL price gives NULL revenue; negative prices or quantities give negative revenue.
    """
    return df.withColumn("revenue", F.col(price) * F.col(measure))


def report_projection(df: DataFrame) -> DataFrame:
    """The five reporting columns in fixed order; the integer SKU rendered as decimal text.

    The key stays integral until here, so ``795220`` never renders as ``795220.0``.
    """
    return df.select(
        F.col("sku_id").cast("string").alias("sku_id"),
        F.col("date_id").cast("date").alias("date_id"),
        F.col("price").cast("double").alias("price"),
        F.col("sales").cast("bigint").alias("sales"),
        F.col("revenue").cast("double").alias("revenue"),
    )


def report_sort_order() -> list[Column]:
    """SKU as text by code point ('10' before '2'), then day, then price (NULL last), then sales."""
    return [
        F.col("sku_id").asc(),
        F.col("date_id").asc(),
        F.col("price").asc_nulls_last(),
        F.col("sales").asc(),
    ]


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number rows 1, 2, ... in ``order`` without moving them into one task.

    A global ``row_number`` would pull every row into a single partition.  Here
    Spark range-partitions and sorts the rows, and the sorted partitions are
    saved with a reliable ``checkpoint`` (in the session's checkpoint folder),
    which fixes their boundaries.  Each partition is counted, the counts (one
    row per partition, so their size is bounded by the partition count) become
    running offsets, and a row's position is its partition's offset plus its
    index inside the partition.
    """
    sorted_rows = (
        df.orderBy(*order)
        .checkpoint()
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_index", F.monotonically_increasing_id())
    )
    counts = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"),
    )
    # monotonically_increasing_id keeps the partition index above bit 33.
    index_in_part = F.col("_index") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return sorted_rows.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + index_in_part + 1).alias(name), *df.columns
    )


def report_order(report: DataFrame) -> DataFrame:
    """The report with a ``position`` column in reading order."""
    return with_position(report.select(*REPORT_COLUMNS), report_sort_order())
