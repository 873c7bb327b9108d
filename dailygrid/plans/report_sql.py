"""The daily revenue report as one Spark SQL statement over stored tables."""

from __future__ import annotations

from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from dailygrid.functions.dates import as_date
from dailygrid.schemas import DEFAULT_END, DEFAULT_START


def daily_revenue_query() -> str:
    """The report's SQL text, with ``:period_start``/``:period_end`` parameters."""
    return resources.files("dailygrid.plans").joinpath("daily_revenue.sql").read_text()


def daily_revenue_sql(
    spark: SparkSession,
    products: DataFrame,
    sales: DataFrame,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
) -> DataFrame:
    """Run the report SQL with the period bounds passed as query parameters."""
    return spark.sql(
        daily_revenue_query(),
        args={"period_start": as_date(start), "period_end": as_date(end)},
        product=products,
        sales=sales,
    )
