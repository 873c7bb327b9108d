"""Collapse repeated ingestions of a record to its latest version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailygrid.functions.ordering import latest_first
from dailygrid.schemas import NATURAL_KEY, TIEBREAK_COLUMNS, VERSION_COLUMN


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] = NATURAL_KEY,
    version: str = VERSION_COLUMN,
    tiebreak: Sequence[str] = TIEBREAK_COLUMNS,
) -> DataFrame:
    """Keep one row per key: the greatest version, ties broken by the tiebreak columns.

    A later version replaces earlier ones even when its measure is 0 or NULL;
    versions are never summed.  Rows equal in key, version and tiebreak are
    interchangeable for every column the report reads, so the choice between
    them does not change any result.

    Plan: the rank is a top-1 window, which Spark runs as a partial
    ``WindowGroupLimit`` before the shuffle and a final one after it, so exact
    replays and superseded versions that share a map task never cross the
    network.  The shuffle is hashed on the whole natural key, so a hot SKU is
    spread over its many baskets.  Filters on key columns (such as the order
    day) are pushed below the window into the scan by Catalyst.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*latest_first(version, tiebreak)))
    return df.withColumn("_version_rank", rank).where("_version_rank = 1").drop("_version_rank")
