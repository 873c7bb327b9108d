"""Which products are bought together: pairs with their lift over chance, and larger sets."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailygrid.plans.report import in_period_latest_sales
from dailygrid.schemas import DEFAULT_END, DEFAULT_START


def products_bought_together(
    sales: DataFrame, start: date | str = DEFAULT_START, end: date | str = DEFAULT_END
) -> DataFrame:
    """One row per pair of SKUs that some basket of the period holds together, sku_a < sku_b.

    A basket holds a SKU if the latest version of one of its sales has units; cancelled, returned
    and unknown quantities don't count.  lift is the share of baskets with both SKUs over the share
    expected if they were bought independently.  Baskets are joined with themselves, so Spark can
    split a very large one, and pairs are counted before they are shuffled.
    """
    items = in_period_latest_sales(sales, start, end).where("sales > 0").select("order_id", "sku_id").distinct()
    left, right = (items.select("order_id", F.col("sku_id").alias(name)) for name in ("sku_a", "sku_b"))
    pairs = left.join(right, "order_id").where("sku_a < sku_b").groupBy("sku_a", "sku_b").agg(F.count("*").alias("baskets"))
    per_sku = items.groupBy("sku_id").agg(F.count("*").alias("n"))
    all_baskets = items.agg(F.count_distinct("order_id")).scalar()
    for side in ("a", "b"):
        pairs = pairs.join(per_sku.select(F.col("sku_id").alias(f"sku_{side}"), F.col("n").alias(f"baskets_{side}")), f"sku_{side}")
    lift = F.col("baskets") * all_baskets / (F.col("baskets_a") * F.col("baskets_b"))
    return pairs.select("sku_a", "sku_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


def frequent_baskets(
    sales: DataFrame,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
    share: float = 1 / 50_000,
    least_baskets: int = 2,
    least_size: int = 3,
) -> DataFrame:
    """Sets of `least_size` or more SKUs that many baskets hold together: skus, size and baskets.

    A set is listed if at least `share` of all baskets and at least `least_baskets` hold it, whatever else
    they hold. Spark's FP-growth deals the baskets out by product group and grows a prefix tree for
    each, so no task sees all baskets, and baskets that are too small for a set are left out before.
    """
    items = in_period_latest_sales(sales, start, end).where("sales > 0")
    baskets = items.groupBy("order_id").agg(F.collect_set("sku_id").alias("items"))
    count, large = baskets.agg(F.count("*"), F.count_if(F.size("items") >= least_size)).first()
    least = max(least_baskets, math.ceil(share * count))
    # The support is a share of the baskets that are looked at; half a basket less keeps it clear of rounding.
    growth = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(large, 1)))
    found = growth.fit(baskets.where(F.size("items") >= least_size).select("items")).freqItemsets
    found = found.where((F.size("items") >= least_size) & (F.col("freq") >= least))
    return found.select(F.array_join(F.sort_array("items").cast("array<string>"), ",").alias("skus"), F.size("items").alias("size"), F.col("freq").alias("baskets"))


# Reference statement in DuckDB SQL over the stored tables, for January 2025.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH latest AS (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY sku_id, order_id, orderdate_utc
        ORDER BY insert_timestamp_utc DESC NULLS LAST, sales DESC NULLS LAST) AS rn
    FROM sales_feed WHERE orderdate_utc BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'),
items AS (SELECT DISTINCT order_id, sku_id FROM latest WHERE rn = 1 AND sales > 0),
per_sku AS (SELECT sku_id, COUNT(*) AS n FROM items GROUP BY sku_id),
pairs AS (
    SELECT a.sku_id AS sku_a, b.sku_id AS sku_b, COUNT(*) AS baskets
    FROM items a JOIN items b ON a.order_id = b.order_id AND a.sku_id < b.sku_id GROUP BY ALL)
SELECT sku_a, sku_b, baskets, a.n AS baskets_a, b.n AS baskets_b,
       baskets * (SELECT COUNT(DISTINCT order_id) FROM items) / (a.n * b.n) AS lift
FROM pairs JOIN per_sku a ON a.sku_id = sku_a JOIN per_sku b ON b.sku_id = sku_b
"""
