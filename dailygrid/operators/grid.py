"""The dense product-by-day frame and the lookup of daily totals into it.

The frame has one row per product row and day.  Generating it with ``explode``
over a day sequence is narrow: no cross join and nothing broadcast.

Daily totals are attached *before* the frame is expanded.  Totals are first
folded into one map per SKU (day -> total; at most one entry per day of the
period, so its size is bounded by the period length, not by the data).  The
product rows are joined to those maps on SKU alone, and only then exploded
into days, each day looking its total up in the map.  The shuffle therefore
carries product rows and per-SKU maps, never the products-times-days frame,
which is the size of the whole report.  When the maps are small, adaptive
execution turns the join into a broadcast of the measured map side.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailygrid.functions.dates import period_days

DAY_MAP = "_totals_by_day"


def totals_by_key(
    totals: DataFrame, key: str = "sku_id", day: str = "orderdate_utc", measure: str = "sales"
) -> DataFrame:
    """One row per key with a map from day to that day's total."""
    return totals.groupBy(key).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(day), F.col(measure)))).alias(DAY_MAP)
    )


def product_day_grid(
    products: DataFrame,
    start: date | str | Column,
    end: date | str | Column,
    columns: tuple[str, ...] = ("sku_id", "price"),
) -> DataFrame:
    """Every product row paired with every day of [start, end] as ``date_id``.

    A SKU listed twice gives two rows per day; an inverted period gives none.
    """
    return products.select(*columns, F.explode(period_days(start, end)).alias("date_id")).select(
        columns[0], "date_id", *columns[1:]
    )


def grid_lookup(
    products: DataFrame,
    totals: DataFrame,
    start: date | str | Column,
    end: date | str | Column,
    key: str = "sku_id",
    day: str = "orderdate_utc",
    measure: str = "sales",
    price: str = "price",
) -> DataFrame:
    """The product-by-day frame with each cell's daily total, NULL where there is none.

    Totals of keys absent from ``products`` appear nowhere.
    """
    by_key = totals_by_key(totals, key, day, measure)
    joined = products.select(key, price).join(by_key, key, "left")
    return joined.select(
        key, F.explode(period_days(start, end)).alias("date_id"), price, DAY_MAP
    ).select(key, "date_id", price, F.try_element_at(F.col(DAY_MAP), F.col("date_id")).alias(measure))


def zero_fill(df: DataFrame, measure: str = "sales") -> DataFrame:
    """Missing or NULL totals become 0, on the measure only; other columns stay as they are."""
    return df.withColumn(measure, F.coalesce(F.col(measure), F.lit(0).cast("bigint")))
