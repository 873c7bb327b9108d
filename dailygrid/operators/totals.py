"""Daily totals of a measure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_totals(
    df: DataFrame,
    keys: Sequence[str] = ("sku_id",),
    day: str = "orderdate_utc",
    measure: str = "sales",
) -> DataFrame:
    """Sum of ``measure`` per key and day; NULLs are skipped and an all-NULL cell is NULL.

    A hash aggregate with a map-side partial sum: every task folds its rows per
    cell before the shuffle, so a SKU holding a large share of all rows sends at
    most one partial row per day from each task.
    """
    return df.groupBy(*keys, day).agg(F.sum(measure).alias(measure))
