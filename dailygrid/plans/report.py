"""The dense daily revenue report, built with the DataFrame API.

Plan of ``daily_revenue``::

    sales --period filter (pushed to scan)--> latest version per sale (top-1 window)
          --> units per SKU and day (partial + final hash aggregate)
          --> one day->units map per SKU
    product rows --join on SKU--> explode days of the period --> look up units,
          zero-fill, price, project

Only sales rows, per-SKU maps and product rows are shuffled; the dense frame is
produced after the last shuffle.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailygrid.functions.dates import period_days
from dailygrid.operators.grid import DAY_MAP, grid_lookup, totals_by_key, zero_fill
from dailygrid.operators.period import calendar, within_period
from dailygrid.operators.pricing import priced_measure, report_projection
from dailygrid.operators.totals import daily_totals
from dailygrid.operators.versions import latest_per_key
from dailygrid.schemas import DEFAULT_END, DEFAULT_START


def in_period_latest_sales(
    sales: DataFrame, start: date | str = DEFAULT_START, end: date | str = DEFAULT_END
) -> DataFrame:
    """The latest version of every sale ordered within the period.

    Filtering first is exact because the order day is part of the natural key:
    all versions of a sale share it.
    """
    return latest_per_key(within_period(sales, "orderdate_utc", start, end))


def daily_quantities(
    sales: DataFrame, start: date | str = DEFAULT_START, end: date | str = DEFAULT_END
) -> DataFrame:
    """Units per SKU and order day from the latest in-period versions, unknown SKUs included."""
    return daily_totals(in_period_latest_sales(sales, start, end))


def daily_revenue_frame(
    products: DataFrame,
    sales: DataFrame,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
) -> DataFrame:
    """The priced product-by-day frame, integer SKU: sku_id, date_id, price, sales, revenue."""
    totals = daily_quantities(sales, start, end)
    return priced_measure(zero_fill(grid_lookup(products, totals, start, end)))


def daily_revenue(
    products: DataFrame,
    sales: DataFrame,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
) -> DataFrame:
    """Dense daily revenue: one row per product row and day of [start, end].

    sales is the day's total over the latest versions of its sales (0 if none),
    revenue is price times sales, and sales of SKUs missing from ``products``
    are dropped.  A SKU listed twice has two rows per day.
    """
    return report_projection(daily_revenue_frame(products, sales, start, end))


def multi_period_revenue(products: DataFrame, sales: DataFrame, periods: DataFrame) -> DataFrame:
    """The report for every row of ``periods`` in one job, tagged with ``period_id``.

    A day's total does not depend on which period asks for it, so sales are
    deduplicated and summed once for the union of the periods' days.  The
    period list is attached to every product row through a scalar subquery (one
    value, the size of the period table), and each product row is exploded
    into its periods' days after the join, as in ``daily_revenue``.
    """
    days = calendar(periods).select(F.col("date_id").alias("orderdate_utc")).distinct()
    wanted = sales.join(days, "orderdate_utc", "left_semi")
    by_key = totals_by_key(daily_totals(latest_per_key(wanted)))
    period_list = periods.select(
        F.collect_list(F.struct("period_id", "period_start", "period_end"))
    ).scalar()
    per_period = (
        products.select("sku_id", "price")
        .join(by_key, "sku_id", "left")
        .select("sku_id", "price", DAY_MAP, F.explode(period_list).alias("_period"))
    )
    cells = per_period.select(
        F.col("_period.period_id").alias("period_id"),
        "sku_id",
        "price",
        DAY_MAP,
        F.explode(period_days(F.col("_period.period_start"), F.col("_period.period_end"))).alias(
            "date_id"
        ),
    )
    looked_up = cells.select(
        "period_id",
        "sku_id",
        "date_id",
        "price",
        F.try_element_at(F.col(DAY_MAP), F.col("date_id")).alias("sales"),
    )
    priced = priced_measure(zero_fill(looked_up))
    return priced.select(
        "period_id",
        F.col("sku_id").cast("string").alias("sku_id"),
        "date_id",
        "price",
        "sales",
        "revenue",
    )


# Reference statements in DuckDB SQL over the stored tables (views named as the
# tables), used by the tests to check the DataFrame plans for January 2025.

LATEST_VERSIONS_SQL = """
SELECT sku_id, order_id, sales, orderdate_utc, insert_timestamp_utc
FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY sku_id, order_id, orderdate_utc
        ORDER BY insert_timestamp_utc DESC NULLS LAST, sales DESC NULLS LAST) AS rn
    FROM sales_feed)
WHERE rn = 1
"""

IN_PERIOD_LATEST_SALES_SQL = f"""
SELECT * FROM ({LATEST_VERSIONS_SQL})
WHERE orderdate_utc BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
"""

PERIOD_FILTER_SQL = """
SELECT sku_id, order_id, sales, orderdate_utc, insert_timestamp_utc FROM sales_feed
WHERE orderdate_utc BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
"""

DAILY_QUANTITY_TOTALS_SQL = f"""
SELECT sku_id, orderdate_utc, CAST(SUM(sales) AS BIGINT) AS sales
FROM ({IN_PERIOD_LATEST_SALES_SQL}) GROUP BY sku_id, orderdate_utc
"""

PRODUCT_DAY_GRID_SQL = """
SELECT p.sku_id, CAST(d.d AS DATE) AS date_id, p.price
FROM product_catalog p,
     generate_series(DATE '2025-01-01', DATE '2025-01-31', INTERVAL 1 DAY) AS d(d)
"""

GRID_LOOKUP_SQL = f"""
SELECT g.sku_id, g.date_id, g.price, t.sales
FROM ({PRODUCT_DAY_GRID_SQL}) g
LEFT JOIN ({DAILY_QUANTITY_TOTALS_SQL}) t ON t.sku_id = g.sku_id AND t.orderdate_utc = g.date_id
"""

ZERO_FILL_SQL = f"""
SELECT sku_id, date_id, price, CAST(COALESCE(sales, 0) AS BIGINT) AS sales FROM ({GRID_LOOKUP_SQL})
"""

PRICED_MEASURE_SQL = f"""
SELECT sku_id, date_id, price, sales, price * sales AS revenue FROM ({ZERO_FILL_SQL})
"""

DAILY_REVENUE_REPORT_SQL = f"""
SELECT CAST(sku_id AS VARCHAR) AS sku_id, date_id, price, sales, revenue FROM ({PRICED_MEASURE_SQL})
"""

REPORT_ORDER_SQL = f"""
SELECT ROW_NUMBER() OVER (
           ORDER BY sku_id COLLATE "C", date_id, price ASC NULLS LAST, sales) AS position,
       sku_id, date_id, price, sales, revenue
FROM ({DAILY_REVENUE_REPORT_SQL})
"""

CALENDAR_DAYS_SQL = """
SELECT period_id, CAST(d.d AS DATE) AS date_id
FROM report_periods,
     generate_series(period_start, period_end, INTERVAL 1 DAY) AS d(d)
WHERE period_start <= period_end
"""

MULTI_PERIOD_REVENUE_SQL = f"""
WITH latest AS ({LATEST_VERSIONS_SQL}),
daily AS (SELECT sku_id, orderdate_utc, SUM(sales) AS sales FROM latest GROUP BY ALL),
days AS ({CALENDAR_DAYS_SQL})
SELECT c.period_id, CAST(p.sku_id AS VARCHAR) AS sku_id, c.date_id, p.price,
       CAST(COALESCE(t.sales, 0) AS BIGINT) AS sales,
       p.price * COALESCE(t.sales, 0) AS revenue
FROM product_catalog p
CROSS JOIN days c
LEFT JOIN daily t ON t.sku_id = p.sku_id AND t.orderdate_utc = c.date_id
"""
