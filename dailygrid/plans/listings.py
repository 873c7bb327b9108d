"""Sales priced at the listing that was in force when they came in."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailygrid.operators.period import within_period
from dailygrid.schemas import DEFAULT_END, DEFAULT_START, NATURAL_KEY


def price_intervals(products: DataFrame) -> DataFrame:
    """sku_id, price, and the time [since, until) in which each listing was in force.

    Every SKU's intervals cover all time: `since` is NULL for the first, `until` for the last. The price
    is NULL before the first listing. Listings without a stamp were always there. Of listings with
    the same stamp the greater price counts.
    """
    stamped = products.select("sku_id", "price", F.col("insert_timestamp_utc").alias("since"))
    never = products.select("sku_id", F.lit(None).cast("double").alias("price"), F.lit(None).cast("timestamp_ntz").alias("since")).distinct()
    listings = stamped.union(never).groupBy("sku_id", "since").agg(F.max("price").alias("price"))
    following = F.lead("since").over(Window.partitionBy("sku_id").orderBy(F.asc_nulls_first("since")))
    return listings.withColumn("until", following)


def price_at_sale(
    products: DataFrame,
    sales: DataFrame,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
) -> DataFrame:
    """One row per sale of a listed product in the period, with its price when it came in.

    A sale comes in with its first stamped version, so later corrections change its units, not its
    price; without any stamp it came in at the start of its order day. One aggregation finds the
    latest units and the first stamp of each sale. A sale meets exactly one interval of its
    SKU, so the join adds no rows, and Spark can split the sales of a popular product.
    """
    latest = F.max(F.struct("insert_timestamp_utc", "sales"))["sales"]
    facts = within_period(sales, "orderdate_utc", start, end).groupBy(*NATURAL_KEY).agg(
        latest.alias("sales"), F.min("insert_timestamp_utc").alias("came_in")
    )
    facts = facts.withColumn("came_in", F.coalesce("came_in", F.col("orderdate_utc").cast("timestamp_ntz")))
    began = F.col("since").isNull() | (F.col("since") <= F.col("came_in"))
    lasts = F.col("until").isNull() | (F.col("until") > F.col("came_in"))
    intervals = price_intervals(products).withColumnRenamed("sku_id", "listed")
    priced = facts.join(intervals, (F.col("sku_id") == F.col("listed")) & began & lasts)
    return priced.select(*NATURAL_KEY, "came_in", "sales", "price", (F.col("price") * F.col("sales")).alias("revenue"))


# Reference statement in DuckDB SQL over the stored tables, for January 2025.
PRICE_AT_SALE_SQL = """
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY sku_id, order_id, orderdate_utc
        ORDER BY insert_timestamp_utc DESC NULLS LAST, sales DESC NULLS LAST) AS rn,
        MIN(insert_timestamp_utc) OVER (PARTITION BY sku_id, order_id, orderdate_utc) AS first_stamp
    FROM sales_feed WHERE orderdate_utc BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'),
facts AS (
    SELECT sku_id, order_id, orderdate_utc, COALESCE(first_stamp, CAST(orderdate_utc AS TIMESTAMP)) AS came_in, sales
    FROM ranked WHERE rn = 1 AND sku_id IN (SELECT sku_id FROM product_catalog)),
priced AS (
    SELECT f.*, p.price, ROW_NUMBER() OVER (
        PARTITION BY f.sku_id, f.order_id, f.orderdate_utc
        ORDER BY p.insert_timestamp_utc DESC NULLS LAST, p.price DESC NULLS LAST) AS place
    FROM facts f LEFT JOIN product_catalog p
      ON p.sku_id = f.sku_id AND (p.insert_timestamp_utc IS NULL OR p.insert_timestamp_utc <= f.came_in))
SELECT sku_id, order_id, orderdate_utc, came_in, sales, price, price * sales AS revenue FROM priced WHERE place = 1
"""
