"""Table layouts, the natural key of a sale and the default reporting period.

The report is a dense product-by-day table: every product row appears on every
day of the period, whether or not it sold.  These schemas are the contract
between the sources, the operators and the published table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import types as T

PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.LongType()),
        T.StructField("sku_description", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("insert_timestamp_utc", T.TimestampNTZType()),
    ]
)

SALES_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("sales", T.LongType()),
        T.StructField("orderdate_utc", T.DateType()),
        T.StructField("insert_timestamp_utc", T.TimestampNTZType()),
    ]
)

# The five reporting columns, in the order readers rely on.
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("sku_id", T.StringType()),
        T.StructField("date_id", T.DateType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("sales", T.LongType()),
        T.StructField("revenue", T.DoubleType()),
    ]
)

# The published table adds the build time as its technical last column.
PUBLISHED_SCHEMA = T.StructType(
    REPORT_SCHEMA.fields + [T.StructField("insert_timestamp_utc", T.TimestampNTZType())]
)

PRODUCT_COLUMNS = tuple(PRODUCT_SCHEMA.fieldNames())
SALES_COLUMNS = tuple(SALES_SCHEMA.fieldNames())
REPORT_COLUMNS = tuple(REPORT_SCHEMA.fieldNames())

# A sale is identified by SKU, basket and order day; every ingestion of it is a version.
NATURAL_KEY = ("sku_id", "order_id", "orderdate_utc")
VERSION_COLUMN = "insert_timestamp_utc"
# Among versions ingested at the same instant the greater quantity wins, so re-runs agree.
TIEBREAK_COLUMNS = ("sales",)

DEFAULT_START = date(2025, 1, 1)
DEFAULT_END = date(2025, 1, 31)
