"""Publishing only what passes the checks, and comparing the catalog with its CSV export."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailygrid.functions.parsing import strict_double, strict_long, strict_utc_timestamp
from dailygrid.plans.checks import grid_coverage
from dailygrid.plans.publish import publish, read_published, stamp
from dailygrid.plans.report import daily_revenue, in_period_latest_sales
from dailygrid.schemas import DEFAULT_END, DEFAULT_START, SALES_COLUMNS


def checked_report_job(
    products: DataFrame,
    sales: DataFrame,
    root: str,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
    built_at: datetime | str | None = None,
) -> int:
    """Publish ``root/report`` with one row per SKU and day; return the rows written.

    Exact copies of a listing count once.  Set aside with a reason are the listings of a SKU that
    still has several (``root/products_aside``), and sales of such SKUs or of none
    (``root/sales_aside``).  The report is built under ``root/candidates`` and published only if it
    covers every SKU and day once and its units and those set aside are all units of the period's
    latest versions; otherwise ``ValueError`` is raised and the previous report stays.
    """
    spark = products.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        publish(rows, f"{root}/{name}")
        return read_published(spark, f"{root}/{name}")

    listings = products.distinct()
    skus = written(listings.groupBy("sku_id").agg(F.count("*").alias("listings"), F.max("price").alias("price")), "skus")
    repeated = skus.where("listings > 1").select("sku_id")
    written(listings.join(repeated, "sku_id", "left_semi").withColumn("reason", F.lit("listed_more_than_once")), "products_aside")

    latest = in_period_latest_sales(sales, start, end).select(*SALES_COLUMNS)
    reason = F.when(F.col("listings").isNull(), "unknown_product").when(F.col("listings") > 1, "product_listed_more_than_once")
    judged = written(latest.join(skus.select("sku_id", "listings"), "sku_id", "left").select(*SALES_COLUMNS, reason.alias("reason")), "sales_judged")
    aside = written(judged.where("reason is not null"), "sales_aside")

    single = skus.where("listings = 1").select("sku_id", "price")
    report = written(daily_revenue(single, judged.where("reason is null").drop("reason"), start, end), "candidates")
    _require_complete(single, report, aside, latest, start, end)
    return publish(stamp(report, built_at), f"{root}/report")


def _require_complete(products: DataFrame, report: DataFrame, aside: DataFrame, latest: DataFrame, start, end) -> None:
    def units(rows: DataFrame) -> int:
        return rows.agg(F.sum("sales")).first()[0] or 0

    if not grid_coverage(products, report, start, end).isEmpty():
        raise ValueError("the report doesn't have exactly one row for each SKU and day")
    found, expected = units(report) + units(aside), units(latest)
    if found != expected:
        raise ValueError(f"the report and the sales set aside have {found} units, the feed has {expected}")


def unreadable_listings(records: DataFrame) -> DataFrame:
    """Records of a product export whose SKU can't be read, by file and record number."""
    return records.where(strict_long("sku_id")[1]).select("source_file", "record_no", "sku_id")


def export_differences(products: DataFrame, records: DataFrame) -> DataFrame:
    """SKUs whose listings in the catalog and in its CSV export (raw text) aren't the same.

    A listing and a record match if SKU, description, price and time are equal, NULL like NULL and a
    missing description like an empty one; each is matched once.  Records without a readable SKU are
    left out, those with another unreadable value match nothing.  One grouping over both sides
    counts equal rows, so nothing is joined.
    """
    sku, no_sku = strict_long("sku_id")
    (price, bad_price), (time, bad_time) = strict_double("price"), strict_utc_timestamp("insert_timestamp_utc")
    text = F.coalesce("sku_description", F.lit(""))
    stored = products.select("sku_id", text.alias("text"), "price", F.col("insert_timestamp_utc").alias("time"), F.lit(False).alias("bad"), F.lit(1).alias("stored"))
    exported = records.where(~no_sku).select(
        sku.alias("sku_id"), text.alias("text"), price.alias("price"), time.alias("time"), (bad_price | F.coalesce(bad_time, F.lit(False))).alias("bad"), F.lit(0).alias("stored")
    )
    equal = stored.unionByName(exported).groupBy("sku_id", "text", "price", "time", "bad").agg(
        F.count_if(F.col("stored") == 1).alias("a"), F.count_if(F.col("stored") == 0).alias("b")
    )
    per_sku = equal.groupBy("sku_id").agg(
        F.sum("a").alias("catalog_rows"), F.sum("b").alias("export_rows"), F.sum(F.least("a", "b")).alias("matched_rows")
    )
    return per_sku.where("catalog_rows > matched_rows or export_rows > matched_rows")


# Reference statement in DuckDB SQL over the stored tables, for January 2025.
CHECKED_REPORT_SQL = """
WITH listed AS (
    SELECT sku_id, MAX(price) AS price FROM (SELECT DISTINCT * FROM product_catalog)
    GROUP BY sku_id HAVING COUNT(*) = 1),
latest AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY sku_id, order_id, orderdate_utc
        ORDER BY insert_timestamp_utc DESC NULLS LAST, sales DESC NULLS LAST) AS rn
    FROM sales_feed),
totals AS (SELECT sku_id, orderdate_utc, SUM(sales) AS sales FROM latest WHERE rn = 1 GROUP BY ALL)
SELECT CAST(l.sku_id AS VARCHAR) AS sku_id, CAST(d.d AS DATE) AS date_id, price,
       CAST(COALESCE(sales, 0) AS BIGINT) AS sales, price * COALESCE(sales, 0) AS revenue,
       TIMESTAMP '2025-02-10 06:00:00' AS insert_timestamp_utc
FROM listed l CROSS JOIN generate_series(DATE '2025-01-01', DATE '2025-01-31', INTERVAL 1 DAY) AS d(d)
LEFT JOIN totals t ON t.sku_id = l.sku_id AND t.orderdate_utc = CAST(d.d AS DATE)
"""
