"""Every stored-table job against its reference statement in DuckDB SQL.

Runs on the smallest tables and on the odd copy (NULLs, repeated rows and keys).
"""

import os

import pytest

from dailygrid import tasks
from dailygrid.plans import baskets, checks, demand, drift, feed_profiles, gate, history, listings, report, summaries
from dailygrid.streaming import arrivals
from dailygrid.streaming import baskets as basket_stream
from tests.helpers import duckdb_rows, rows_of, same_rows

CASES = [
    (tasks.daily_revenue_report, report.DAILY_REVENUE_REPORT_SQL),
    (tasks.stored_table_scan, "SELECT * FROM sales_feed"),
    (tasks.latest_sale_version, report.LATEST_VERSIONS_SQL),
    (tasks.period_filter, report.PERIOD_FILTER_SQL),
    (tasks.daily_quantity_totals, report.DAILY_QUANTITY_TOTALS_SQL),
    (tasks.in_period_latest, report.IN_PERIOD_LATEST_SALES_SQL),
    (tasks.calendar_days, report.CALENDAR_DAYS_SQL),
    (tasks.product_grid, report.PRODUCT_DAY_GRID_SQL),
    (tasks.grid_cells, report.GRID_LOOKUP_SQL),
    (tasks.zero_filled, report.ZERO_FILL_SQL),
    (tasks.priced, report.PRICED_MEASURE_SQL),
    (tasks.projected, report.DAILY_REVENUE_REPORT_SQL),
    (tasks.ordered_report, report.REPORT_ORDER_SQL),
    (tasks.multi_period_revenue, report.MULTI_PERIOD_REVENUE_SQL),
    (tasks.exact_replays, feed_profiles.EXACT_REPLAYS_SQL),
    (tasks.version_ties, feed_profiles.VERSION_TIES_SQL),
    (tasks.superseded_versions, feed_profiles.SUPERSEDED_VERSIONS_SQL),
    (tasks.key_version_history, feed_profiles.KEY_VERSION_HISTORY_SQL),
    (tasks.cancelled_sales, feed_profiles.CANCELLED_SALES_SQL),
    (tasks.late_ingestions, feed_profiles.LATE_INGESTIONS_SQL),
    (tasks.out_of_period_sales, feed_profiles.OUT_OF_PERIOD_SALES_SQL),
    (tasks.unknown_sku_sales, feed_profiles.UNKNOWN_SKU_SALES_SQL),
    (tasks.unsold_products, feed_profiles.UNSOLD_PRODUCTS_SQL),
    (tasks.duplicate_products, feed_profiles.DUPLICATE_PRODUCTS_SQL),
    (tasks.price_anomalies, feed_profiles.PRICE_ANOMALIES_SQL),
    (tasks.report_totals, summaries.REPORT_TOTALS_SQL),
    (tasks.report_day_totals, summaries.REPORT_DAY_TOTALS_SQL),
    (tasks.product_period_totals, summaries.PRODUCT_PERIOD_TOTALS_SQL),
    (tasks.grid_coverage, checks.GRID_COVERAGE_SQL),
    (tasks.quantity_conservation, checks.QUANTITY_CONSERVATION_SQL),
    (tasks.output_contract, checks.OUTPUT_CONTRACT_SQL),
    (tasks.build_stamp, tasks.STAMPED_REPORT_SQL),
    (tasks.atomic_refresh, tasks.STAMPED_REPORT_SQL),
    (tasks.replace_from_query, tasks.STAMPED_REPORT_SQL),
    (tasks.rows_written, tasks.ROWS_WRITTEN_SQL),
    (tasks.rebuild_idempotence, tasks.REBUILD_IDEMPOTENCE_SQL),
    (tasks.revenue_full_refresh, tasks.REVENUE_FULL_REFRESH_SQL),
    (tasks.report_drift_by_ingestion_cutoff, drift.REPORT_DRIFT_SQL),
    (tasks.products_bought_together, baskets.PRODUCTS_BOUGHT_TOGETHER_SQL),
    (tasks.checked_revenue_publish, gate.CHECKED_REPORT_SQL),
    (tasks.stream_late_arrivals, arrivals.ARRIVALS_SQL),
    (tasks.price_at_sale, listings.PRICE_AT_SALE_SQL),
    (tasks.sales_as_known, history.UNITS_HISTORY_SQL),
    (tasks.revenue_bridge, history.REVENUE_BRIDGE_SQL),
    (tasks.idle_stretches, demand.IDLE_STRETCHES_SQL),
    (tasks.stream_basket_values, basket_stream.BASKET_FIGURES_SQL),
    (tasks.latest_sales_upsert, tasks.LATEST_SALES_UPSERT_SQL),
    (tasks.ingestion_day_replay, tasks.INGESTION_DAY_REPLAY_SQL),
    (tasks.streaming_daily_totals, tasks.STREAMING_DAILY_TOTALS_SQL),
    (tasks.streaming_revenue_report, tasks.STREAMING_REVENUE_REPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference(spark, data_dir, folder, job, sql):
    tables = os.path.join(data_dir, folder)
    assert same_rows(rows_of(job(spark, tables)), duckdb_rows(tables, sql))


def test_reports_reconcile_and_rebuilds_agree(spark, small_tables):
    assert tasks.reconcile_reports(spark, small_tables).count() == 0
    assert rows_of(tasks.rebuild_idempotence(spark, small_tables))[0][2] == 0
