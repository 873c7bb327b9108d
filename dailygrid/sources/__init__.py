"""Sources: stored Parquet tables and strictly validated CSV drops."""

from dailygrid.sources.tables import (
    PERIODS_SCHEMA,
    read_periods,
    read_products,
    read_sales,
    read_table,
    table_path,
)

__all__ = [
    "PERIODS_SCHEMA",
    "read_periods",
    "read_products",
    "read_sales",
    "read_table",
    "table_path",
]
