"""Period filters and calendars."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dailygrid.functions.dates import as_date_column, period_days
from dailygrid.schemas import VERSION_COLUMN


def within_period(
    df: DataFrame, day: str, start: date | str | Column, end: date | str | Column
) -> DataFrame:
    """Rows whose ``day`` lies in [start, end], both bounds inclusive.

    An inverted period keeps nothing.  With literal bounds the predicate reaches
    the Parquet scan as a pushed filter, and prunes partitions when the table is
    partitioned by that day.
    """
    return df.where(F.col(day).between(as_date_column(start), as_date_column(end)))


def ingested_before(df: DataFrame, cutoff: datetime | str, version: str = VERSION_COLUMN) -> DataFrame:
    """Rows ingested strictly before ``cutoff``: the feed as it stood at that moment.

    Rows without an ingestion time are left out, since nobody can say they had arrived.
    """
    if isinstance(cutoff, datetime):
        cutoff = cutoff.isoformat(sep=" ")
    return df.where(F.col(version) < F.lit(cutoff).cast("timestamp_ntz"))


def calendar(
    periods: DataFrame,
    start: str = "period_start",
    end: str = "period_end",
    keep: tuple[str, ...] = ("period_id",),
) -> DataFrame:
    """One row per day of every period row, bounds inclusive, as ``date_id``.

    A period that ends before it starts contributes no rows.  The work is a
    generator over the period rows, so it is narrow and needs no join.
    """
    return periods.select(*keep, F.explode(period_days(F.col(start), F.col(end))).alias("date_id"))
