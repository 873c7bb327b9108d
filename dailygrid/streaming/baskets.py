"""Lines, units and value of every basket, kept current while sales and corrections stream in.

Spark's state store keeps the distinct versions of each basket's sales, which are few. A micro-batch gets
only the baskets that it touched back from it, works out their figures and publishes these as one version
named by the batch id. The table is each basket's newest row, so a batch never rewrites other
baskets, and a replayed batch changes nothing. Corrections count however late they come, so no
watermark drops state; with many open baskets, let Spark keep it in RocksDB
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailygrid.plans.publish import has_version, publish, published_versions, version_name
from dailygrid.schemas import NATURAL_KEY

BASKET = "order_id string, lines bigint, units bigint, value double"


def basket_figures(versions: DataFrame, products: DataFrame) -> DataFrame:
    """order_id, lines, units and value, from all versions of the baskets' sales.

    Lines have units in their latest version. A line without a price or units adds no value. The
    newest listing of a product prices it, the dearer one of equal stamps. A cancelled basket has zeros.
    """
    prices = products.groupBy("sku_id").agg(F.max(F.struct("insert_timestamp_utc", "price"))["price"].alias("price"))
    latest = versions.groupBy(*NATURAL_KEY).agg(F.max(F.struct("insert_timestamp_utc", "sales"))["sales"].alias("sales"))
    priced = latest.join(prices, "sku_id", "left")
    return priced.groupBy("order_id").agg(
        F.count_if(F.col("sales") != 0).alias("lines"),
        F.coalesce(F.sum("sales"), F.lit(0)).alias("units"),
        F.coalesce(F.sum(F.col("price") * F.col("sales")), F.lit(0.0)).alias("value"),
    )


def stream_baskets(sales_stream: DataFrame, products: DataFrame, root: str) -> str:
    """Run the stream to the end of its available input; return the folder of the results.

    A restarted run goes on where the last one stopped.
    """
    spark = sales_stream.sparkSession
    versions = F.collect_set(F.struct("sku_id", "orderdate_utc", "insert_timestamp_utc", "sales")).alias("versions")

    def update(touched: DataFrame, batch_id: int) -> None:
        name = version_name(batch_id + 1)
        if not has_version(spark, f"{root}/baskets", name):
            figures = basket_figures(touched.select("order_id", F.inline("versions")), products)
            publish(figures.withColumn("batch", F.lit(batch_id)), f"{root}/baskets", version=name)

    query = (
        sales_stream.groupBy("order_id")
        .agg(versions)
        .writeStream.outputMode("update")
        .foreachBatch(update)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return root


def streamed_baskets(spark: SparkSession, root: str) -> DataFrame:
    """The current row of every basket that a stream run at ``root`` has seen."""
    found = [f"{root}/baskets/{v}" for v in published_versions(spark, f"{root}/baskets")]
    if not found:
        return spark.createDataFrame([], BASKET)
    rows = spark.read.parquet(*found)
    newest = rows.groupBy("order_id").agg(F.max(F.struct("batch", "lines", "units", "value")).alias("row"))
    return newest.select("order_id", "row.lines", "row.units", "row.value")


# Reference statement in DuckDB SQL over the stored tables.
BASKET_FIGURES_SQL = """
WITH latest AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sku_id, order_id, orderdate_utc
        ORDER BY insert_timestamp_utc DESC NULLS LAST, sales DESC NULLS LAST) AS rn FROM sales_feed),
prices AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY sku_id
        ORDER BY insert_timestamp_utc DESC NULLS LAST, price DESC NULLS LAST) AS rn FROM product_catalog)
SELECT order_id, COUNT(*) FILTER (WHERE sales <> 0) AS lines, CAST(COALESCE(SUM(sales), 0) AS BIGINT) AS units,
       COALESCE(SUM(price * sales), 0) AS value
FROM latest l LEFT JOIN prices p ON p.sku_id = l.sku_id AND p.rn = 1 WHERE l.rn = 1 GROUP BY order_id
"""
