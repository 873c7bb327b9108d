"""Report jobs: build, stamp and publish, returning the rows written."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailygrid.plans.publish import publish, read_published, stamp
from dailygrid.plans.report import daily_revenue, multi_period_revenue
from dailygrid.plans.report_sql import daily_revenue_sql
from dailygrid.schemas import DEFAULT_END, DEFAULT_START


def report_job(
    products: DataFrame,
    sales: DataFrame,
    root: str,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
    built_at: datetime | str | None = None,
    table: str | None = None,
) -> int:
    """Build the report with the DataFrame API, stamp it and publish it atomically."""
    return publish(stamp(daily_revenue(products, sales, start, end), built_at), root, table)


def sql_report_job(
    spark: SparkSession,
    products: DataFrame,
    sales: DataFrame,
    root: str,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
    built_at: datetime | str | None = None,
    table: str | None = None,
) -> int:
    """Build the report with its SQL statement (bounds as parameters), stamp and publish it."""
    report = daily_revenue_sql(spark, products, sales, start, end)
    return publish(stamp(report, built_at), root, table)


def rows_written_per_period(
    products: DataFrame, sales: DataFrame, periods: DataFrame, root: str
) -> DataFrame:
    """Publish every requested period's report in one write and count the rows of each.

    The reports are written together as one version, and the per-period
    counts come from the published table itself.  A period that
    ends before it starts writes nothing and shows 0.
    """
    report = multi_period_revenue(products, sales, periods)
    spark = products.sparkSession
    publish(report, root)
    written = read_published(spark, root).groupBy("period_id").agg(
        F.count(F.lit(1)).alias("rows_written")
    )
    return periods.select("period_id").join(written, "period_id", "left").select(
        "period_id", F.coalesce(F.col("rows_written"), F.lit(0).cast("bigint")).alias("rows_written")
    )
