"""What the report said at any past moment, and why it changed since.

The feed keeps every version of a sale with the time it came in. So the units of a product on an order
day have a history: they hold from one ingestion that changed them to the next. The history is stored once as
intervals, and a report as of any moment reads the interval that was open then.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dailygrid.operators.grid import grid_lookup, zero_fill
from dailygrid.operators.period import calendar, within_period
from dailygrid.operators.pricing import priced_measure, report_projection
from dailygrid.plans.publish import build_time_column
from dailygrid.schemas import DEFAULT_END, DEFAULT_START, NATURAL_KEY

CELL = ("sku_id", "orderdate_utc")


def units_history(sales: DataFrame) -> DataFrame:
    """sku_id, orderdate_utc, known_from, known_to and units, for each time in which the units stayed the same.

    `known_from` is NULL for what was always known (rows without a stamp) and `known_to` for what
    still holds. A cell's first interval starts with its first known row.

    Each version changes its cell by the difference to the version before. Changes at the same time are
    added up before they are sent, so a popular product sends one row for each moment, not each sale.
    """
    stamp = F.col("insert_timestamp_utc")
    versions = sales.groupBy(*NATURAL_KEY, stamp.alias("known_from")).agg(F.coalesce(F.max("sales"), F.lit(0)).alias("units"))
    versions_of_sale = Window.partitionBy(*NATURAL_KEY).orderBy(F.asc_nulls_first("known_from"))
    change = F.col("units") - F.coalesce(F.lag("units").over(versions_of_sale), F.lit(0))
    changes = versions.withColumn("change", change).groupBy(*CELL, "known_from").agg(F.sum("change").alias("change"))
    in_order = Window.partitionBy(*CELL).orderBy(F.asc_nulls_first("known_from"))
    states = changes.withColumn("units", F.sum("change").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    states = states.withColumn("before", F.lag("units").over(in_order)).where(~F.col("units").eqNullSafe(F.col("before")))
    return states.select(*CELL, "known_from", F.lead("known_from").over(in_order).alias("known_to"), "units")


def totals_as_known(history: DataFrame, moment: datetime | str) -> DataFrame:
    """Units per SKU and order day as they were known at `moment`, from a stored history."""
    at = build_time_column(moment)
    began = F.col("known_from").isNull() | (F.col("known_from") <= at)
    return history.where(began & (F.col("known_to").isNull() | (F.col("known_to") > at))).select(*CELL, F.col("units").alias("sales"))


def report_as_known(
    products: DataFrame,
    history: DataFrame,
    moment: datetime | str,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
) -> DataFrame:
    """The dense daily report with the units that were known at `moment`."""
    totals = totals_as_known(within_period(history, "orderdate_utc", start, end), moment)
    return report_projection(priced_measure(zero_fill(grid_lookup(products, totals, start, end))))


def _sum_where(condition: Column, value: Column, name: str) -> Column:
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0)).alias(name)


def revenue_bridge(
    products: DataFrame,
    sales: DataFrame,
    cutoff: datetime | str,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
) -> DataFrame:
    """One row per day: revenue before and after, and what changed it, by cause.

    The first build saw only rows stamped before `cutoff`, the last sees all. A sale that the first
    lacks is late; one that ended at 0 units is a cancellation; others went up or down. Prices
    count once for each listing, as in the report. Both builds come from one aggregation by sale, and
    changes are added up by product and day before they meet prices.
    """
    version = F.struct("insert_timestamp_utc", "sales")
    seen = F.col("insert_timestamp_utc") < build_time_column(cutoff)
    facts = within_period(sales, "orderdate_utc", start, end).groupBy(*NATURAL_KEY).agg(
        F.max(F.when(seen, version)).alias("first"), F.max(version).alias("last")
    )
    before, after = (F.coalesce(F.col(f"{build}.sales"), F.lit(0)) for build in ("first", "last"))
    cause = F.when(F.col("first").isNull(), "late").when(after == 0, "cancelled").when(after > before, "more").otherwise("less")
    units = facts.groupBy(*CELL, cause.alias("cause")).agg(F.sum(before).alias("before"), F.sum(after).alias("after"))
    prices = products.groupBy("sku_id").agg(F.sum("price").alias("price"))
    priced = units.join(prices, "sku_id").withColumn("changed", (F.col("after") - F.col("before")) * F.col("price"))
    columns = {"late_sales": "late", "cancellations": "cancelled", "increases": "more", "decreases": "less"}
    by_day = priced.groupBy(F.col("orderdate_utc").alias("date_id")).agg(
        F.sum(F.col("before") * F.col("price")).alias("revenue_before"),
        *[_sum_where(F.col("cause") == name, F.col("changed"), column) for column, name in columns.items()],
        F.sum(F.col("after") * F.col("price")).alias("revenue_after"),
    )
    bounds = products.sparkSession.range(1).select(F.lit(start).cast("date").alias("period_start"), F.lit(end).cast("date").alias("period_end"))
    return calendar(bounds, keep=()).join(by_day, "date_id", "left").fillna(0.0)


# Reference statements in DuckDB SQL over the stored tables, for January 2025.

UNITS_HISTORY_SQL = """
WITH moments AS (
    SELECT DISTINCT sku_id, orderdate_utc, insert_timestamp_utc AS moment FROM sales_feed),
known AS (
    SELECT m.sku_id, m.orderdate_utc, m.moment, s.order_id, s.sales, ROW_NUMBER() OVER (
        PARTITION BY m.sku_id, m.orderdate_utc, m.moment, s.order_id
        ORDER BY s.insert_timestamp_utc DESC NULLS LAST, s.sales DESC NULLS LAST) AS rn
    FROM moments m JOIN sales_feed s
      ON s.sku_id = m.sku_id AND s.orderdate_utc = m.orderdate_utc
     AND (s.insert_timestamp_utc IS NULL OR s.insert_timestamp_utc <= m.moment)),
states AS (
    SELECT sku_id, orderdate_utc, moment, CAST(COALESCE(SUM(sales), 0) AS BIGINT) AS units
    FROM known WHERE rn = 1 GROUP BY ALL),
changes AS (
    SELECT *, LAG(units) OVER (PARTITION BY sku_id, orderdate_utc ORDER BY moment NULLS FIRST) AS earlier FROM states)
SELECT sku_id, orderdate_utc, moment AS known_from,
       LEAD(moment) OVER (PARTITION BY sku_id, orderdate_utc ORDER BY moment NULLS FIRST) AS known_to, units
FROM changes WHERE units IS DISTINCT FROM earlier
"""

REVENUE_BRIDGE_SQL = """
WITH feed AS (
    SELECT *, insert_timestamp_utc < TIMESTAMP '2025-02-01' AS seen FROM sales_feed
    WHERE orderdate_utc BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'),
last AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sku_id, order_id, orderdate_utc
        ORDER BY insert_timestamp_utc DESC NULLS LAST, sales DESC NULLS LAST) AS rn FROM feed),
first AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sku_id, order_id, orderdate_utc
        ORDER BY insert_timestamp_utc DESC NULLS LAST, sales DESC NULLS LAST) AS rn FROM feed WHERE seen),
facts AS (
    SELECT l.orderdate_utc, p.price, f.sku_id IS NULL AS late, COALESCE(f.sales, 0) AS b, COALESCE(l.sales, 0) AS a
    FROM last l LEFT JOIN first f ON f.rn = 1 AND f.sku_id = l.sku_id AND f.order_id = l.order_id AND f.orderdate_utc = l.orderdate_utc
    JOIN product_catalog p ON p.sku_id = l.sku_id AND p.price IS NOT NULL WHERE l.rn = 1),
days AS (SELECT CAST(d AS DATE) AS date_id FROM generate_series(DATE '2025-01-01', DATE '2025-01-31', INTERVAL 1 DAY) AS t(d))
SELECT date_id, COALESCE(SUM(price * b), 0) AS revenue_before,
       COALESCE(SUM(price * (a - b)) FILTER (WHERE late), 0) AS late_sales,
       COALESCE(SUM(price * (a - b)) FILTER (WHERE NOT late AND a = 0), 0) AS cancellations,
       COALESCE(SUM(price * (a - b)) FILTER (WHERE NOT late AND a <> 0 AND a > b), 0) AS increases,
       COALESCE(SUM(price * (a - b)) FILTER (WHERE NOT late AND a <> 0 AND a < b), 0) AS decreases,
       COALESCE(SUM(price * a), 0) AS revenue_after
FROM days LEFT JOIN facts ON orderdate_utc = date_id GROUP BY date_id
"""
