"""Demand of each product over time: idle stretches, lasting shifts and a short forecast.

All three look at one series per product: its units on every day of a period, 0 included. A series is an
array as long as the period, so products are spread over tasks however many days they sold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailygrid.functions.dates import as_date_column, period_days
from dailygrid.operators.grid import DAY_MAP, totals_by_key
from dailygrid.operators.period import ingested_before
from dailygrid.plans.report import daily_quantities
from dailygrid.schemas import DEFAULT_END, DEFAULT_START

LEAST_DAYS, HISTORY_DAYS, FORECAST_DAYS = 7, 28, 5


def daily_series(
    products: DataFrame,
    sales: DataFrame,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
) -> DataFrame:
    """sku_id and units, an array with one entry per day of the period, for every listed SKU once."""
    by_key = totals_by_key(daily_quantities(sales, start, end))
    units = F.transform(period_days(start, end), lambda day: F.coalesce(F.try_element_at(DAY_MAP, day), F.lit(0)))
    return products.select("sku_id").distinct().join(by_key, "sku_id", "left").select("sku_id", units.alias("units"))


def idle_stretches(
    products: DataFrame,
    sales: DataFrame,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
) -> DataFrame:
    """The longest run of days without sales for each product, the earliest of equally long ones.

    A run lies between two days with sales, or a bound of the period. Products that sold every day have
    0 idle days and no dates; a period that ends before it starts gives no rows.
    """
    days = F.size("units")
    sold = F.filter(F.sequence(F.lit(1), days), lambda i: F.get("units", i - 1) != 0)
    series = daily_series(products, sales, start, end).where(days > 0).select("sku_id", F.concat(F.array(F.lit(0)), sold, F.array(days + 1)).alias("borders"))
    runs = F.transform(
        F.sequence(F.lit(1), F.size("borders") - 1),
        lambda i: F.struct((F.get("borders", i) - F.get("borders", i - 1) - 1).alias("days"), (-F.get("borders", i - 1)).alias("before")),
    )
    longest = series.select("sku_id", F.array_max(runs).alias("run"))
    first = F.date_add(as_date_column(start), -F.col("run.before"))
    idle = F.col("run.days")
    return longest.select(
        "sku_id", F.when(idle > 0, first).alias("idle_from"), F.when(idle > 0, F.date_add(first, idle - 1)).alias("idle_to"), idle.alias("idle_days")
    )


def shift_days(units: np.ndarray, least_days: int = LEAST_DAYS) -> np.ndarray:
    """For each series (a row) the first days of its stretches after the first, as True in [row, day].

    Stretches have `least_days` or more and cost their squared distance from their mean; each cut costs
    2 * ln(days) times the variance. All series are solved together, from the last day back. Of equal
    costs the fewest cuts win, then the earliest.
    """
    rows, days = units.shape
    sums, squares = (np.pad(np.cumsum(v, 1), ((0, 0), (1, 0))) for v in (units, units**2))

    def spread(i: int, j: int) -> np.ndarray:
        total = sums[:, j] - sums[:, i]
        return ((j - i) * (squares[:, j] - squares[:, i]) - total**2) / (j - i)

    cut_cost = 2 * math.log(max(days, 1)) * spread(0, days) / days
    cost, cuts, until = np.zeros((days + 1, rows)), np.zeros((days + 1, rows), int), np.full((days + 1, rows), days)
    for i in [*range(days - least_days, least_days - 1, -1), 0]:
        cost[i] = spread(i, days)
        # Later ends first, so that an earlier one replaces them where cost and cuts are equal.
        for j in range(days - least_days, i + least_days - 1, -1):
            new, more = spread(i, j) + cut_cost + cost[j], cuts[j] + 1
            equal = np.abs(new - cost[i]) <= 1e-9 * np.maximum(new, cost[i])
            better = np.where(equal, more <= cuts[i], new < cost[i])
            cost[i], cuts[i], until[i] = np.where(better, new, cost[i]), np.where(better, more, cuts[i]), np.where(better, j, until[i])
    found, at = np.zeros((rows, days + 1), bool), np.zeros(rows, int)
    while (at < days).any():
        at = np.where(at < days, until[at, np.arange(rows)], days)
        found[np.arange(rows), at] = True
    return found[:, :days]


def demand_shifts(
    products: DataFrame,
    sales: DataFrame,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
    least_days: int = LEAST_DAYS,
) -> DataFrame:
    """Days on which a product's demand changed for good, with the mean daily units before and after."""

    def shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch["units"].flatten().to_numpy().reshape(batch.num_rows, -1)
            row, day = np.nonzero(shift_days(units, least_days))
            before = np.where(np.append(-1, row[:-1]) == row, np.append(0, day[:-1]), 0)
            after = np.where(np.append(row[1:], -1) == row, np.append(day[1:], 0), units.shape[1])
            levels = [pa.array([units[r, a:b].mean() for r, a, b in zip(row, *ends, strict=True)], pa.float64()) for ends in ((before, day), (day, after))]
            yield pa.RecordBatch.from_arrays([batch["sku_id"].take(pa.array(row)), pa.array(day.astype(np.int32)), *levels], ["sku_id", "day", "level_before", "level_after"])

    series = daily_series(products, sales, start, end).where(F.size("units") >= 2 * least_days)
    found = series.mapInArrow(shifts, "sku_id long, day int, level_before double, level_after double")
    return found.select("sku_id", F.date_add(as_date_column(start), F.col("day")).alias("changed_on"), "level_before", "level_after")


def demand_forecast(
    products: DataFrame, sales: DataFrame, first_day: date, days: int = FORECAST_DAYS, history_days: int = HISTORY_DAYS
) -> DataFrame:
    """Each product's expected units on `first_day` and the following days, beside what came in.

    The forecast is the middle value of the last `history_days` days, which has the least absolute error
    for a steady demand, and ignores single large orders. It learns only from rows that had come in
    before `first_day`. `last_week` is what the same weekday brought a week earlier, as known then.
    """
    known = ingested_before(sales, first_day.isoformat())
    series = daily_series(products, known, first_day - timedelta(days=history_days), first_day - timedelta(days=1))
    middle = F.get(F.array_sort("units"), F.lit(history_days // 2)) + F.get(F.array_sort("units"), F.lit((history_days - 1) // 2))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead")
    week_before = F.get("units", F.lit(history_days - 7) + F.pmod("ahead", F.lit(7)))
    expected = series.select("sku_id", "units", (middle / 2).alias("forecast"), ahead).select(
        "sku_id", F.date_add(F.lit(first_day), F.col("ahead")).alias("date_id"), "forecast", week_before.alias("last_week")
    )
    came = daily_quantities(sales, first_day, first_day + timedelta(days=days - 1)).withColumnRenamed("orderdate_utc", "date_id")
    return expected.join(came, ["sku_id", "date_id"], "left").select("sku_id", "date_id", "forecast", F.coalesce("sales", F.lit(0)).alias("sales"), "last_week")


# Reference statement in DuckDB SQL over the stored tables, for January 2025.
IDLE_STRETCHES_SQL = """
WITH ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sku_id, order_id, orderdate_utc
        ORDER BY insert_timestamp_utc DESC NULLS LAST, sales DESC NULLS LAST) AS rn FROM sales_feed),
sold AS (
    SELECT sku_id, orderdate_utc AS d FROM ranked
    WHERE rn = 1 AND orderdate_utc BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
    GROUP BY ALL HAVING COALESCE(SUM(sales), 0) <> 0),
idle AS (
    SELECT p.sku_id, CAST(t.d AS DATE) AS d
    FROM (SELECT DISTINCT sku_id FROM product_catalog) p,
         generate_series(DATE '2025-01-01', DATE '2025-01-31', INTERVAL 1 DAY) AS t(d)
    WHERE (p.sku_id, CAST(t.d AS DATE)) NOT IN (SELECT (sku_id, d) FROM sold)),
islands AS (SELECT *, d - CAST(ROW_NUMBER() OVER (PARTITION BY sku_id ORDER BY d) AS INTEGER) AS island FROM idle),
runs AS (SELECT sku_id, MIN(d) AS idle_from, MAX(d) AS idle_to, CAST(COUNT(*) AS INTEGER) AS idle_days FROM islands GROUP BY sku_id, island),
best AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY sku_id ORDER BY idle_days DESC, idle_from) AS place FROM runs)
SELECT p.sku_id, idle_from, idle_to, COALESCE(idle_days, 0) AS idle_days
FROM (SELECT DISTINCT sku_id FROM product_catalog) p LEFT JOIN best b ON b.sku_id = p.sku_id AND place = 1
"""
