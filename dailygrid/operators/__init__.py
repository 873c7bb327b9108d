"""Reusable DataFrame -> DataFrame operators; column names are arguments."""

from dailygrid.operators.grid import grid_lookup, product_day_grid, totals_by_key, zero_fill
from dailygrid.operators.period import calendar, ingested_before, within_period
from dailygrid.operators.pricing import (
    priced_measure,
    report_order,
    report_projection,
    report_sort_order,
    with_position,
)
from dailygrid.operators.totals import daily_totals
from dailygrid.operators.versions import latest_per_key

__all__ = [
    "calendar",
    "daily_totals",
    "grid_lookup",
    "ingested_before",
    "latest_per_key",
    "priced_measure",
    "product_day_grid",
    "report_order",
    "report_projection",
    "report_sort_order",
    "totals_by_key",
    "with_position",
    "within_period",
    "zero_fill",
]
