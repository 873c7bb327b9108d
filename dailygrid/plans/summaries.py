"""Headline figures computed from report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailygrid.plans.report import DAILY_REVENUE_REPORT_SQL


def report_totals(report: DataFrame) -> DataFrame:
    """One row: report rows, rows with sales, units and non-NULL revenue."""
    return report.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("sales") != 0).alias("rows_with_sales"),
        F.sum("sales").alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def report_day_totals(report: DataFrame) -> DataFrame:
    """Per day across all products: units, revenue (0 if none) and SKUs with sales."""
    return report.groupBy("date_id").agg(
        F.sum("sales").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.count_distinct(F.when(F.col("sales") != 0, F.col("sku_id"))).alias("skus_with_sales"),
    )


def product_period_totals(report: DataFrame) -> DataFrame:
    """Per SKU over the period: units, revenue (NULL if none) and days with sales."""
    return report.groupBy("sku_id").agg(
        F.sum("sales").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count_distinct(F.when(F.col("sales") != 0, F.col("date_id"))).alias("days_with_sales"),
    )


# Reference statements in DuckDB SQL, over the report for January 2025.

def _over_report(select: str) -> str:
    return f"WITH report AS ({DAILY_REVENUE_REPORT_SQL}) {select}"


REPORT_TOTALS_SQL = _over_report(
    "SELECT COUNT(*) AS rows, COUNT(*) FILTER (WHERE sales <> 0) AS rows_with_sales, "
    "CAST(SUM(sales) AS BIGINT) AS units, SUM(revenue) AS revenue FROM report"
)

REPORT_DAY_TOTALS_SQL = _over_report(
    "SELECT date_id, CAST(SUM(sales) AS BIGINT) AS units, COALESCE(SUM(revenue), 0) AS revenue, "
    "COUNT(DISTINCT sku_id) FILTER (WHERE sales <> 0) AS skus_with_sales "
    "FROM report GROUP BY date_id"
)

PRODUCT_PERIOD_TOTALS_SQL = _over_report(
    "SELECT sku_id, CAST(SUM(sales) AS BIGINT) AS units, SUM(revenue) AS revenue, "
    "COUNT(DISTINCT date_id) FILTER (WHERE sales <> 0) AS days_with_sales "
    "FROM report GROUP BY sku_id"
)
