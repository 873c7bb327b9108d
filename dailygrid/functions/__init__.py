"""Column expressions shared by the operators: version order, dates and strict parsing."""

from dailygrid.functions.dates import as_date, as_date_column, period_days
from dailygrid.functions.ordering import latest_first
from dailygrid.functions.parsing import (
    strict_date,
    strict_double,
    strict_long,
    strict_utc_timestamp,
)

__all__ = [
    "as_date",
    "as_date_column",
    "period_days",
    "latest_first",
    "strict_date",
    "strict_double",
    "strict_long",
    "strict_utc_timestamp",
]
