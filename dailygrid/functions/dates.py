"""Date literals and inclusive day ranges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: date | str) -> date:
    """A Python date from a date or an ISO ``YYYY-MM-DD`` string."""
    return value if isinstance(value, date) else date.fromisoformat(value)


def as_date_column(value: date | str | Column) -> Column:
    """A date given as a Python date, an ISO string or a Column, as a DateType column."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def period_days(start: date | str | Column, end: date | str | Column) -> Column:
    """Array of every day from start to end inclusive, or NULL when start is after end.

    ``sequence`` would count backwards for an inverted range; the guard makes
    such a period empty instead, and exploding NULL yields no rows.
    """
    s, e = as_date_column(start), as_date_column(end)
    return F.when(s <= e, F.sequence(s, e))
