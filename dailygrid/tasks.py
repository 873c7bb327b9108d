"""Named jobs over a folder of stored tables.

Every function takes ``(spark, tables_dir)``, reads the stored Parquet tables
``product_catalog``, ``sales_feed`` and ``report_periods`` from that folder and
returns a DataFrame.  Jobs that publish write under the session's work root
(``spark.checkpoint.dir``) and return the table they read back.  Defaults are
the January 2025 reporting period and, where a job stamps a build, the build
time 2025-02-10 06:00:00.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dailygrid.operators import (
    calendar,
    grid_lookup,
    ingested_before,
    priced_measure,
    product_day_grid,
    report_order as order_report,
    report_projection,
    within_period,
    zero_fill,
)
from dailygrid.plans import baskets, checks, demand, drift, feed_profiles, gate, history, listings, sketches, summaries
from dailygrid.plans.incremental import apply_batches
from dailygrid.plans.incremental import ingestion_day_replay as replay_ingestion_days
from dailygrid.plans.jobs import report_job, rows_written_per_period, sql_report_job
from dailygrid.plans.publish import publish, published_versions, read_published, stamp
from dailygrid.plans.report import (
    CALENDAR_DAYS_SQL,
    DAILY_QUANTITY_TOTALS_SQL,
    DAILY_REVENUE_REPORT_SQL,
    LATEST_VERSIONS_SQL,
    daily_quantities,
    daily_revenue,
    in_period_latest_sales,
    multi_period_revenue as multi_period_report,
)
from dailygrid.plans.report_sql import daily_revenue_sql
from dailygrid.schemas import DEFAULT_END, DEFAULT_START, SALES_COLUMNS
from dailygrid.sources.tables import read_periods, read_products, read_sales, table_path
from dailygrid.storage import run_folder, work_root
from dailygrid.streaming.arrivals import stream_arrivals
from dailygrid.streaming.baskets import stream_baskets, streamed_baskets
from dailygrid.streaming.totals import (
    sales_table_stream,
    stream_daily_totals,
    streamed_report,
    streamed_totals,
)

BUILD_TIME = datetime(2025, 2, 10, 6, 0, 0)
# The first build of a full refresh sees the feed as it stood at the end of January.
FIRST_BUILD_CUTOFF = datetime(2025, 2, 1, 0, 0, 0)
FIRST_FORECAST_DAY = date(2025, 2, 1)


def _use_utc(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def products_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    _use_utc(spark)
    return read_products(spark, table_path(tables_dir, "product_catalog"))


def sales_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    _use_utc(spark)
    return read_sales(spark, table_path(tables_dir, "sales_feed"))


def periods_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    _use_utc(spark)
    return read_periods(spark, table_path(tables_dir, "report_periods"))


def _report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_revenue(products_of(spark, tables_dir), sales_of(spark, tables_dir))


# Operators of the report, each shown on the stored tables.


def stored_table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored sales row with its declared types and column order."""
    return sales_of(spark, tables_dir)


def latest_sale_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_profiles.latest_sale_version(sales_of(spark, tables_dir))


def period_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return within_period(sales_of(spark, tables_dir), "orderdate_utc", DEFAULT_START, DEFAULT_END)


def daily_quantity_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_quantities(sales_of(spark, tables_dir))


def in_period_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return in_period_latest_sales(sales_of(spark, tables_dir)).select(*SALES_COLUMNS)


def calendar_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return calendar(periods_of(spark, tables_dir))


def product_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return product_day_grid(products_of(spark, tables_dir), DEFAULT_START, DEFAULT_END)


def _looked_up(spark: SparkSession, tables_dir: str) -> DataFrame:
    totals = daily_quantities(sales_of(spark, tables_dir))
    return grid_lookup(products_of(spark, tables_dir), totals, DEFAULT_START, DEFAULT_END)


def grid_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _looked_up(spark, tables_dir)


def zero_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return zero_fill(_looked_up(spark, tables_dir))


def priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return priced_measure(zero_fill(_looked_up(spark, tables_dir)))


def projected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report_projection(priced_measure(zero_fill(_looked_up(spark, tables_dir))))


def daily_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _report(spark, tables_dir)


def ordered_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Numbering checkpoints the sorted rows, so the session needs its checkpoint folder.
    work_root(spark)
    return order_report(_report(spark, tables_dir))


def multi_period_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multi_period_report(
        products_of(spark, tables_dir), sales_of(spark, tables_dir), periods_of(spark, tables_dir)
    )


# Feed profiles.


def exact_replays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_profiles.exact_replays(sales_of(spark, tables_dir))


def version_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_profiles.version_ties(sales_of(spark, tables_dir))


def superseded_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_profiles.superseded_versions(sales_of(spark, tables_dir))


def key_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_profiles.key_version_history(sales_of(spark, tables_dir))


def cancelled_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_profiles.cancelled_sales(sales_of(spark, tables_dir))


def late_ingestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_profiles.late_ingestions(sales_of(spark, tables_dir))


def out_of_period_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_profiles.out_of_period_sales(sales_of(spark, tables_dir))


def unknown_sku_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_profiles.unknown_sku_sales(products_of(spark, tables_dir), sales_of(spark, tables_dir))


def unsold_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_profiles.unsold_products(products_of(spark, tables_dir), sales_of(spark, tables_dir))


def duplicate_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_profiles.duplicate_products(products_of(spark, tables_dir))


def price_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_profiles.price_anomalies(products_of(spark, tables_dir))


def approx_distinct_orders_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_profiles.approx_distinct_orders_per_day(sales_of(spark, tables_dir))


def approx_distinct_sales_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_profiles.approx_distinct_sales_keys(sales_of(spark, tables_dir))


def approx_daily_units_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_profiles.approx_daily_units_quantiles(sales_of(spark, tables_dir))


# Figures from the report.


def report_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.report_totals(_report(spark, tables_dir))


def report_day_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.report_day_totals(_report(spark, tables_dir))


def product_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.product_period_totals(_report(spark, tables_dir))


# Checks.


def reconcile_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The DataFrame report against the SQL report, money within 0.01."""
    products, sales = products_of(spark, tables_dir), sales_of(spark, tables_dir)
    return checks.reconcile(
        daily_revenue(products, sales), daily_revenue_sql(spark, products, sales), tol=0.01
    )


def grid_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.grid_coverage(products_of(spark, tables_dir), _report(spark, tables_dir))


def quantity_conservation(spark: SparkSession, tables_dir: str) -> DataFrame:
    products, sales = products_of(spark, tables_dir), sales_of(spark, tables_dir)
    return checks.quantity_conservation(products, sales, daily_revenue(products, sales))


def output_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.output_contract(products_of(spark, tables_dir), _report(spark, tables_dir))


# Publishing jobs.


def build_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stamp(_report(spark, tables_dir), BUILD_TIME)


def atomic_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the stamped report as a new version and read the table back."""
    root = run_folder(spark, "revenue")
    report_job(products_of(spark, tables_dir), sales_of(spark, tables_dir), root, built_at=BUILD_TIME)
    return read_published(spark, root)


def replace_from_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the output table with the SQL report's result and read it back."""
    root = run_folder(spark, "revenue")
    products, sales = products_of(spark, tables_dir), sales_of(spark, tables_dir)
    sql_report_job(spark, products, sales, root, built_at=BUILD_TIME)
    return read_published(spark, root)


def daily_revenue_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL job with a build time of now; the published table read back."""
    root = run_folder(spark, "revenue")
    products, sales = products_of(spark, tables_dir), sales_of(spark, tables_dir)
    sql_report_job(spark, products, sales, root)
    return read_published(spark, root)


def rows_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "revenue_by_period")
    return rows_written_per_period(
        products_of(spark, tables_dir), sales_of(spark, tables_dir), periods_of(spark, tables_dir), root
    )


def rebuild_idempotence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the same report twice with the same build time and compare the two versions."""
    root = run_folder(spark, "revenue")
    products, sales = products_of(spark, tables_dir), sales_of(spark, tables_dir)
    report_job(products, sales, root, built_at=BUILD_TIME)
    report_job(products, sales, root, built_at=BUILD_TIME)
    first, second = (read_published(spark, root, v) for v in published_versions(spark, root)[-2:])
    return checks.table_differences(first, second)


def revenue_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the report as of the end of January, then the full rebuild; list changed cells."""
    root = run_folder(spark, "revenue")
    products, sales = products_of(spark, tables_dir), sales_of(spark, tables_dir)
    report_job(products, ingested_before(sales, FIRST_BUILD_CUTOFF), root, built_at=BUILD_TIME)
    report_job(products, sales, root, built_at=BUILD_TIME)
    before, after = (read_published(spark, root, v) for v in published_versions(spark, root)[-2:])

    def per_cell(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("sku_id", "date_id").agg(F.max("sales").alias(name))

    return (
        per_cell(before, "sales_before")
        .join(per_cell(after, "sales_after"), ["sku_id", "date_id"], "full")
        .where(~F.col("sales_before").eqNullSafe(F.col("sales_after")))
    )


# Reference statements in DuckDB SQL for the publishing jobs; the build time is fixed.

STAMPED_REPORT_SQL = (
    "SELECT *, TIMESTAMP '2025-02-10 06:00:00' AS insert_timestamp_utc "
    f"FROM ({DAILY_REVENUE_REPORT_SQL})"
)

ROWS_WRITTEN_SQL = f"""
SELECT r.period_id,
       CAST(COUNT(c.date_id) * (SELECT COUNT(*) FROM product_catalog) AS BIGINT) AS rows_written
FROM report_periods r LEFT JOIN ({CALENDAR_DAYS_SQL}) c ON c.period_id = r.period_id
GROUP BY r.period_id
"""

REBUILD_IDEMPOTENCE_SQL = """
SELECT COUNT(*) * 31 AS rows_first, COUNT(*) * 31 AS rows_second, CAST(0 AS BIGINT) AS differing_rows
FROM product_catalog
"""

_FIRST_BUILD_TOTALS_SQL = """
SELECT sku_id, orderdate_utc, SUM(sales) AS sales FROM (
    SELECT *, ROW_NUMBER() OVER (
        PARTITION BY sku_id, order_id, orderdate_utc
        ORDER BY insert_timestamp_utc DESC NULLS LAST, sales DESC NULLS LAST) AS rn
    FROM sales_feed WHERE insert_timestamp_utc < TIMESTAMP '2025-02-01 00:00:00')
WHERE rn = 1 AND orderdate_utc BETWEEN DATE '2025-01-01' AND DATE '2025-01-31'
GROUP BY ALL
"""

REVENUE_FULL_REFRESH_SQL = f"""
WITH cells AS (
    SELECT DISTINCT p.sku_id, CAST(d.d AS DATE) AS date_id
    FROM product_catalog p,
         generate_series(DATE '2025-01-01', DATE '2025-01-31', INTERVAL 1 DAY) AS d(d)),
before AS ({_FIRST_BUILD_TOTALS_SQL}),
after AS ({DAILY_QUANTITY_TOTALS_SQL})
SELECT CAST(c.sku_id AS VARCHAR) AS sku_id, c.date_id,
       CAST(COALESCE(b.sales, 0) AS BIGINT) AS sales_before,
       CAST(COALESCE(a.sales, 0) AS BIGINT) AS sales_after
FROM cells c
LEFT JOIN before b ON b.sku_id = c.sku_id AND b.orderdate_utc = c.date_id
LEFT JOIN after a ON a.sku_id = c.sku_id AND a.orderdate_utc = c.date_id
WHERE COALESCE(b.sales, 0) <> COALESCE(a.sales, 0)
"""


def table_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows that changed between the build at the end of January and one over the whole feed."""
    products, sales = products_of(spark, tables_dir), sales_of(spark, tables_dir)
    before = daily_revenue(products, ingested_before(sales, FIRST_BUILD_CUTOFF), DEFAULT_START, DEFAULT_END)
    return checks.surplus_rows(before, daily_revenue(products, sales, DEFAULT_START, DEFAULT_END))


def report_drift_by_ingestion_cutoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each day of the January report changed between builds at several ingestion cutoffs."""
    return drift.report_drift(products_of(spark, tables_dir), sales_of(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.products_bought_together(sales_of(spark, tables_dir))


def frequent_baskets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return baskets.frequent_baskets(sales_of(spark, tables_dir))


def price_at_sale(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings.price_at_sale(products_of(spark, tables_dir), sales_of(spark, tables_dir))


def sales_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history of daily units, publish the January report as known at its end, and read the history."""
    stored, reports = run_folder(spark, "units_history"), run_folder(spark, "report_as_known")
    publish(history.units_history(sales_of(spark, tables_dir)), stored)
    known = read_published(spark, stored)
    publish(history.report_as_known(products_of(spark, tables_dir), known, FIRST_BUILD_CUTOFF), reports)
    return known


def revenue_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why each day's revenue changed since the build at the end of January."""
    return history.revenue_bridge(products_of(spark, tables_dir), sales_of(spark, tables_dir), FIRST_BUILD_CUTOFF)


def idle_stretches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.idle_stretches(products_of(spark, tables_dir), sales_of(spark, tables_dir))


def demand_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return demand.demand_shifts(products_of(spark, tables_dir), sales_of(spark, tables_dir))


def demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected units for the five days after January, learned from what had come in by then."""
    return demand.demand_forecast(products_of(spark, tables_dir), sales_of(spark, tables_dir), FIRST_FORECAST_DAY)


def period_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary of each order day, and answer all requested periods from the stored summaries."""
    stored = run_folder(spark, "daily_summaries")
    publish(sketches.daily_summaries(sales_of(spark, tables_dir)), stored)
    return sketches.period_figures(read_published(spark, stored), periods_of(spark, tables_dir))


def catalog_export_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs whose listings differ between the stored catalog and its CSV export.

    Export records without a readable SKU are written to a table of their own.
    """
    products = products_of(spark, tables_dir)
    records = spark.read.parquet(table_path(tables_dir, "product_csv_rows"))
    publish(gate.unreadable_listings(records), run_folder(spark, "unreadable_listings"))
    return gate.export_differences(products, records)


def checked_revenue_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the report from checked input only, and read it back."""
    root = run_folder(spark, "checked_revenue")
    gate.checked_report_job(products_of(spark, tables_dir), sales_of(spark, tables_dir), root, built_at=BUILD_TIME)
    return read_published(spark, f"{root}/report")


# Incremental and streaming jobs.


def latest_sales_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep a latest-version table current: merge January's ingestions, then all days that came after."""
    sales, root = sales_of(spark, tables_dir), run_folder(spark, "latest_sales")
    apply_batches(spark, ingested_before(sales, FIRST_BUILD_CUTOFF), root)
    return apply_batches(spark, sales, root)


def ingestion_day_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return replay_ingestion_days(sales_of(spark, tables_dir))


def streaming_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored feed file through the incremental totals and read the result."""
    _use_utc(spark)
    stream = sales_table_stream(spark, table_path(tables_dir, "sales_feed"))
    root = stream_daily_totals(stream, run_folder(spark, "stream_totals"))
    return streamed_totals(spark, root)


def streaming_revenue_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored feed file through the incremental report against the products."""
    products = products_of(spark, tables_dir)
    stream = sales_table_stream(spark, table_path(tables_dir, "sales_feed"))
    root = stream_daily_totals(stream, run_folder(spark, "stream_report"), products=products)
    return streamed_report(spark, root)


def stream_late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored feed and count new, corrected and late sales per ingestion day."""
    _use_utc(spark)
    stream = sales_table_stream(spark, table_path(tables_dir, "sales_feed"))
    return read_published(spark, f"{stream_arrivals(stream, run_folder(spark, 'stream_arrivals'))}/arrivals")


def stream_basket_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the stored feed and read the figures of every basket at its end."""
    products = products_of(spark, tables_dir)
    stream = sales_table_stream(spark, table_path(tables_dir, "sales_feed"))
    return streamed_baskets(spark, stream_baskets(stream, products, run_folder(spark, "stream_baskets")))


LATEST_SALES_UPSERT_SQL = LATEST_VERSIONS_SQL

INGESTION_DAY_REPLAY_SQL = """
WITH ranked AS (
    SELECT sku_id, order_id, orderdate_utc, CAST(insert_timestamp_utc AS DATE) AS ingest_day,
           -- NULL ranks lowest in both parts of the latest-version order.
           [COALESCE(epoch_us(insert_timestamp_utc), -9223372036854775807),
            COALESCE(sales, -9223372036854775807)] AS rank_key
    FROM sales_feed),
per_batch AS (
    SELECT sku_id, order_id, orderdate_utc, ingest_day, COUNT(*) AS n, MAX(rank_key) AS best
    FROM ranked GROUP BY ALL),
judged AS (
    SELECT *, MAX(best) OVER (
        PARTITION BY sku_id, order_id, orderdate_utc ORDER BY ingest_day ASC NULLS LAST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS state
    FROM per_batch)
SELECT ingest_day, CAST(SUM(n) AS BIGINT) AS rows,
       COUNT(*) FILTER (WHERE state IS NULL) AS new_keys,
       COUNT(*) FILTER (WHERE state IS NOT NULL AND best > state) AS replaced_keys,
       COUNT(*) FILTER (WHERE state IS NOT NULL AND best <= state) AS kept_keys
FROM judged GROUP BY ingest_day
"""

STREAMING_DAILY_TOTALS_SQL = DAILY_QUANTITY_TOTALS_SQL
STREAMING_REVENUE_REPORT_SQL = DAILY_REVENUE_REPORT_SQL
