"""Figures for any period from small stored summaries of each order day, without reading the feed again.

A day's summary holds sketches that can be merged: of the distinct baskets, of the distinct products, and of
the basket sizes. A summary's size doesn't depend on the day's sales.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailygrid.operators.period import calendar
from dailygrid.operators.versions import latest_per_key

# Precision: distinct counts err by 0.8 % (one standard deviation), quantiles by about 0.2 % of the ranks.
DISTINCT_BITS, QUANTILE_ITEMS = 14, 2000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_summaries(sales: DataFrame) -> DataFrame:
    """orderdate_utc, baskets, products and sizes: one row of sketches per order day with sales.

    The latest versions with units count. A basket's size is its units on that day.
    """
    sold = latest_per_key(sales).where("sales > 0")
    baskets = sold.groupBy("orderdate_utc", "order_id").agg(F.sum("sales").alias("units"))
    by_basket = baskets.groupBy("orderdate_utc").agg(
        F.hll_sketch_agg("order_id", DISTINCT_BITS).alias("baskets"), F.kll_sketch_agg_bigint("units", QUANTILE_ITEMS).alias("sizes")
    )
    by_product = sold.groupBy("orderdate_utc").agg(F.hll_sketch_agg("sku_id", DISTINCT_BITS).alias("products"))
    return by_basket.join(by_product, "orderdate_utc")


def period_figures(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """period_id, distinct baskets and products, and quantiles of basket sizes, from `summaries` alone.

    Counts are approximate, and what occurs on several days counts once. A period without sales has
    counts of 0 and NULL quantiles.
    """
    days = calendar(periods).withColumnRenamed("date_id", "orderdate_utc")
    merged = days.join(summaries, "orderdate_utc").groupBy("period_id").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in ("baskets", "products")],
        F.kll_merge_agg_bigint("sizes", QUANTILE_ITEMS).alias("sizes"),
    )
    quantiles = [F.kll_sketch_get_quantile_bigint("sizes", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    figures = merged.select("period_id", "baskets", "products", *quantiles)
    return periods.select("period_id").join(figures, "period_id", "left").fillna(0, ["baskets", "products"])
