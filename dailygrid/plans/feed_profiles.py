"""Profiles of the sales feed: how much of it is repeated, superseded, tied, late or noise.

Each function takes the stored feed (and, where needed, the product table) and
returns a small DataFrame of findings.  All are aggregations or windows keyed on
the natural key or the order day, with map-side partial aggregation, so a hot
SKU or a hot day is folded before it is shuffled.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dailygrid.operators.period import within_period
from dailygrid.operators.totals import daily_totals
from dailygrid.operators.versions import latest_per_key
from dailygrid.plans.report import daily_quantities, in_period_latest_sales
from dailygrid.schemas import DEFAULT_END, DEFAULT_START, NATURAL_KEY, SALES_COLUMNS

KEY = list(NATURAL_KEY)
TS = "insert_timestamp_utc"


def _latest_struct(ts: str = TS, sales: str = "sales"):
    """Struct whose maximum is the latest version: greatest stamp, then greatest quantity.

    Spark orders struct fields with NULL lowest, the same order ``latest_per_key`` uses.
    """
    return F.struct(F.col(ts).alias("ts"), F.col(sales).alias("sales"))


def latest_sale_version(sales: DataFrame) -> DataFrame:
    """The latest version of every sale, all order days."""
    return latest_per_key(sales).select(*SALES_COLUMNS)


def exact_replays(sales: DataFrame) -> DataFrame:
    """Distinct feed rows that occur two or more times; NULL equals NULL."""
    return (
        sales.groupBy(*SALES_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where("copies >= 2")
    )


def version_ties(sales: DataFrame) -> DataFrame:
    """Sales whose greatest ingestion time is carried by two or more distinct rows.

    One shuffle on the natural key: the window and the aggregation share it.
    Within a key and stamp, distinct rows differ only in quantity, so counting
    distinct quantities (NULL as one value) counts the tied rows.
    """
    top = sales.withColumn("_top", F.max(TS).over(Window.partitionBy(*KEY)))
    at_top = top.where(F.col(TS).eqNullSafe(F.col("_top")))
    return (
        at_top.groupBy(*KEY)
        .agg(
            F.max(TS).alias(TS),
            (
                F.count_distinct("sales")
                + F.max(F.when(F.col("sales").isNull(), 1).otherwise(0))
            ).alias("tied_rows"),
            F.max("sales").alias("winning_sales"),
        )
        .where("tied_rows >= 2")
        .select(*KEY, TS, "tied_rows", "winning_sales")
    )


def _marked_versions(sales: DataFrame) -> DataFrame:
    """All rows, marking the first row of every natural key and of every distinct version of it.

    The rows are sorted once by key and version, so copies lie side by side and no task has to hold
    the rows that it has seen.
    """
    versions = Window.partitionBy(*KEY).orderBy(TS, "sales")
    return sales.select(
        *SALES_COLUMNS,
        (F.row_number().over(versions) == 1).alias("_first_of_key"),
        (F.row_number().over(versions) == F.rank().over(versions)).alias("_first_of_version"),
    )


def superseded_versions(sales: DataFrame) -> DataFrame:
    """Per order day: feed rows, natural keys, exact replays and superseded versions.

    rows = natural_keys + replay_rows + superseded_rows.
    """
    per_day = _marked_versions(sales).groupBy("orderdate_utc").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("_first_of_key").alias("natural_keys"),
        F.count_if("_first_of_version").alias("_distinct"),
    )
    return per_day.select(
        "orderdate_utc",
        "rows",
        "natural_keys",
        (F.col("rows") - F.col("_distinct")).alias("replay_rows"),
        (F.col("_distinct") - F.col("natural_keys")).alias("superseded_rows"),
    )


def key_version_history(sales: DataFrame) -> DataFrame:
    """Per sale with two or more distinct rows: versions, ingestion span, latest and change flag."""
    per_key = _marked_versions(sales).groupBy(*KEY).agg(
        F.count_if("_first_of_version").alias("versions"),
        F.min(TS).alias("first_ingested"),
        F.max(TS).alias("last_ingested"),
        F.max(_latest_struct()).alias("_latest"),
        # The extremes of a struct count NULL as a value.
        F.min(F.struct("sales")).alias("_least"),
        F.max(F.struct("sales")).alias("_greatest"),
    )
    return per_key.where("versions >= 2").select(
        *KEY,
        "versions",
        "first_ingested",
        "last_ingested",
        F.col("_latest.sales").alias("latest_sales"),
        (~F.col("_least.sales").eqNullSafe(F.col("_greatest.sales"))).alias("quantity_changed"),
    )


def cancelled_sales(sales: DataFrame) -> DataFrame:
    """Sales whose latest version is 0 units while an earlier row carried units.

    One aggregation per key: the latest version overall, and the latest among
    rows with a non-zero quantity.
    """
    nonzero = F.col("sales").isNotNull() & (F.col("sales") != 0)
    per_key = sales.groupBy(*KEY).agg(
        F.max(_latest_struct()).alias("_latest"),
        F.max(F.when(nonzero, _latest_struct())).alias("_cancelled"),
    )
    return per_key.where(
        (F.col("_latest.sales") == 0) & F.col("_cancelled").isNotNull()
    ).select(
        *KEY,
        F.col("_cancelled.sales").alias("cancelled_units"),
        F.col("_latest.ts").alias("cancelled_at"),
    )


def late_ingestions(
    sales: DataFrame, start: date | str = DEFAULT_START, end: date | str = DEFAULT_END
) -> DataFrame:
    """Latest in-period versions ingested on a calendar day after the period ended."""
    latest = in_period_latest_sales(sales, start, end)
    days_late = F.datediff(F.to_date(F.col(TS)), F.lit(str(end)).cast("date"))
    return latest.select(*SALES_COLUMNS, days_late.alias("days_late")).where("days_late >= 1")


def out_of_period_sales(
    sales: DataFrame, start: date | str = DEFAULT_START, end: date | str = DEFAULT_END
) -> DataFrame:
    """Per order day outside the period: distinct sales and units of their latest versions."""
    outside = sales.where(
        ~F.col("orderdate_utc").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date"))
    )
    return (
        latest_per_key(outside)
        .groupBy("orderdate_utc")
        .agg(
            F.count(F.lit(1)).alias("natural_keys"),
            F.coalesce(F.sum("sales"), F.lit(0).cast("bigint")).alias("units"),
        )
    )


def unknown_sku_sales(
    products: DataFrame,
    sales: DataFrame,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
) -> DataFrame:
    """Per SKU missing from the products: its in-period sales and the units the report drops.

    Sales are folded per SKU before the anti-join, so the join sees one row per SKU.
    """
    per_sku = (
        in_period_latest_sales(sales, start, end)
        .groupBy("sku_id")
        .agg(
            F.count(F.lit(1)).alias("sales_keys"),
            F.coalesce(F.sum("sales"), F.lit(0).cast("bigint")).alias("units"),
        )
    )
    return per_sku.join(products.select("sku_id"), "sku_id", "left_anti")


def unsold_products(
    products: DataFrame,
    sales: DataFrame,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
) -> DataFrame:
    """Distinct product SKUs with no day of non-zero units in the period, with their listing count."""
    sold = (
        daily_quantities(sales, start, end)
        .where(F.col("sales") != 0)
        .select("sku_id")
        .distinct()
    )
    listings = products.groupBy("sku_id").agg(F.count(F.lit(1)).alias("listings"))
    return listings.join(sold, "sku_id", "left_anti")


def approx_distinct_orders_per_day(
    sales: DataFrame,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
    rsd: float = 0.01,
) -> DataFrame:
    """Approximate distinct baskets per order day (HyperLogLog++, relative error ``rsd``)."""
    return (
        within_period(sales, "orderdate_utc", start, end)
        .groupBy("orderdate_utc")
        .agg(F.approx_count_distinct("order_id", rsd).alias("orders"))
    )


def approx_distinct_sales_keys(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact feed rows and an approximate count of distinct natural keys, in one pass."""
    return sales.agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.xxhash64(*KEY), rsd).alias("natural_keys"),
    )


def approx_daily_units_quantiles(
    sales: DataFrame,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
    accuracy: int = 10_000,
) -> DataFrame:
    """Per order day: SKUs with units, and approximate 50th, 90th and 99th percentiles.

    ``percentile_approx`` keeps a bounded sketch per day, so a day with many
    SKUs never gathers its values in one place; rank error is 1/accuracy.
    """
    totals = daily_totals(in_period_latest_sales(sales, start, end)).where(
        F.col("sales").isNotNull()
    )
    per_day = totals.groupBy("orderdate_utc").agg(
        F.count(F.lit(1)).alias("skus"),
        F.percentile_approx("sales", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return per_day.select(
        "orderdate_utc",
        "skus",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def duplicate_products(products: DataFrame) -> DataFrame:
    """SKUs listed more than once: listings, distinct non-NULL prices and exact copies."""
    distinct_rows = products.groupBy(*products.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_sku = distinct_rows.groupBy("sku_id").agg(
        F.sum("_copies").alias("listings"),
        F.count_distinct("price").alias("distinct_prices"),
        F.count(F.lit(1)).alias("_distinct"),
    )
    return per_sku.where("listings > 1").select(
        "sku_id",
        "listings",
        "distinct_prices",
        (F.col("listings") - F.col("_distinct")).alias("exact_copies"),
    )


def price_anomalies(products: DataFrame) -> DataFrame:
    """Product rows whose price makes revenue NULL, zero or negative; repeats kept."""
    issue = (
        F.when(F.col("price").isNull(), "null_price")
        .when(F.col("price") == 0, "zero_price")
        .when(F.col("price") < 0, "negative_price")
    )
    return products.select("sku_id", "price", issue.alias("issue")).where(
        F.col("issue").isNotNull()
    )


# Reference statements in DuckDB SQL over the stored tables, used by the tests.

_LATEST = """
(SELECT sku_id, order_id, sales, orderdate_utc, insert_timestamp_utc FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY sku_id, order_id, orderdate_utc
        ORDER BY insert_timestamp_utc DESC NULLS LAST, sales DESC NULLS LAST) AS rn
    FROM sales_feed) WHERE rn = 1)
"""

_IN_JANUARY = "orderdate_utc BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'"

EXACT_REPLAYS_SQL = """
SELECT sku_id, order_id, sales, orderdate_utc, insert_timestamp_utc, COUNT(*) AS copies
FROM sales_feed GROUP BY ALL HAVING COUNT(*) >= 2
"""

VERSION_TIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM sales_feed),
top AS (SELECT *, MAX(insert_timestamp_utc) OVER (PARTITION BY sku_id, order_id, orderdate_utc) AS m FROM d)
SELECT sku_id, order_id, orderdate_utc, ANY_VALUE(insert_timestamp_utc) AS insert_timestamp_utc,
       COUNT(*) AS tied_rows, MAX(sales) AS winning_sales
FROM top WHERE insert_timestamp_utc IS NOT DISTINCT FROM m
GROUP BY sku_id, order_id, orderdate_utc HAVING COUNT(*) >= 2
"""

SUPERSEDED_VERSIONS_SQL = """
SELECT orderdate_utc,
       COUNT(*) AS rows,
       COUNT(DISTINCT (sku_id, order_id)) AS natural_keys,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_feed s2
                                         WHERE s2.orderdate_utc = s.orderdate_utc)) AS replay_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM sales_feed s2
                              WHERE s2.orderdate_utc = s.orderdate_utc))
         - COUNT(DISTINCT (sku_id, order_id)) AS superseded_rows
FROM sales_feed s GROUP BY orderdate_utc
"""

KEY_VERSION_HISTORY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM sales_feed),
per_key AS (
    SELECT sku_id, order_id, orderdate_utc, COUNT(*) AS versions,
           MIN(insert_timestamp_utc) AS first_ingested, MAX(insert_timestamp_utc) AS last_ingested,
           COUNT(DISTINCT sales) + MAX(CASE WHEN sales IS NULL THEN 1 ELSE 0 END) AS quantities
    FROM d GROUP BY ALL)
SELECT k.sku_id, k.order_id, k.orderdate_utc, k.versions, k.first_ingested, k.last_ingested,
       l.sales AS latest_sales, k.quantities >= 2 AS quantity_changed
FROM per_key k JOIN {_LATEST} l USING (sku_id, order_id, orderdate_utc)
WHERE k.versions >= 2
"""

CANCELLED_SALES_SQL = f"""
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY sku_id, order_id, orderdate_utc
        ORDER BY insert_timestamp_utc DESC NULLS LAST, sales DESC NULLS LAST) AS rn
    FROM sales_feed WHERE sales IS NOT NULL AND sales <> 0)
SELECT l.sku_id, l.order_id, l.orderdate_utc, r.sales AS cancelled_units,
       l.insert_timestamp_utc AS cancelled_at
FROM {_LATEST} l JOIN ranked r USING (sku_id, order_id, orderdate_utc)
WHERE l.sales = 0 AND r.rn = 1
"""

LATE_INGESTIONS_SQL = f"""
SELECT *, CAST(CAST(insert_timestamp_utc AS DATE) - DATE '2025-01-31' AS INTEGER) AS days_late
FROM {_LATEST}
WHERE {_IN_JANUARY} AND CAST(insert_timestamp_utc AS DATE) > DATE '2025-01-31'
"""

OUT_OF_PERIOD_SALES_SQL = f"""
SELECT orderdate_utc, COUNT(*) AS natural_keys, CAST(COALESCE(SUM(sales), 0) AS BIGINT) AS units
FROM {_LATEST} WHERE NOT ({_IN_JANUARY}) GROUP BY orderdate_utc
"""

UNKNOWN_SKU_SALES_SQL = f"""
SELECT sku_id, COUNT(*) AS sales_keys, CAST(COALESCE(SUM(sales), 0) AS BIGINT) AS units
FROM {_LATEST} WHERE {_IN_JANUARY} AND sku_id NOT IN (SELECT sku_id FROM product_catalog)
GROUP BY sku_id
"""

UNSOLD_PRODUCTS_SQL = f"""
WITH daily AS (SELECT sku_id, orderdate_utc, SUM(sales) AS units FROM {_LATEST}
               WHERE {_IN_JANUARY} GROUP BY ALL)
SELECT sku_id, COUNT(*) AS listings FROM product_catalog
WHERE sku_id NOT IN (SELECT sku_id FROM daily WHERE units <> 0)
GROUP BY sku_id
"""

DUPLICATE_PRODUCTS_SQL = """
SELECT sku_id, COUNT(*) AS listings, COUNT(DISTINCT price) AS distinct_prices,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM product_catalog p2
                                         WHERE p2.sku_id = p.sku_id)) AS exact_copies
FROM product_catalog p GROUP BY sku_id HAVING COUNT(*) > 1
"""

PRICE_ANOMALIES_SQL = """
SELECT sku_id, price,
       CASE WHEN price IS NULL THEN 'null_price' WHEN price = 0 THEN 'zero_price'
            ELSE 'negative_price' END AS issue
FROM product_catalog WHERE price IS NULL OR price <= 0
"""
