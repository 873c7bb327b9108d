"""Stored tables: the product catalog, the sales feed and the requested periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dailygrid.schemas import PRODUCT_SCHEMA, SALES_SCHEMA

PERIODS_SCHEMA = T.StructType(
    [
        T.StructField("period_id", T.LongType()),
        T.StructField("period_name", T.StringType()),
        T.StructField("period_start", T.DateType()),
        T.StructField("period_end", T.DateType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a stored Parquet table as ``schema``: declared columns, declared order, every row.

    Only the declared columns are selected, so later projections prune the scan
    further.  Columns are cast only where the stored type differs; timestamps
    stored without a zone keep their wall-clock value.
    """
    df = spark.read.parquet(path)
    stored = {f.name: f.dataType for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name not in stored]
    if missing:
        raise ValueError(f"{path}: missing columns {', '.join(missing)}")
    return df.select(
        *[
            df[f.name] if stored[f.name] == f.dataType else df[f.name].cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_products(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, PRODUCT_SCHEMA)


def read_sales(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, SALES_SCHEMA)


def read_periods(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, PERIODS_SCHEMA)
