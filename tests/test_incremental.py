"""Batch merging, replay counts and the streaming jobs against the batch report."""

import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dailygrid.operators.versions import latest_per_key
from dailygrid.plans import incremental
from dailygrid.plans.incremental import applied_batches, apply_batches, ingestion_batches, read_target
from dailygrid.plans.publish import published_versions
from dailygrid.plans.report import daily_quantities, daily_revenue
from dailygrid.sources.tables import read_products, read_sales, table_path
from dailygrid.streaming.totals import sales_file_stream, stream_daily_totals, streamed_report, streamed_totals
from tests.helpers import rows_of, same_rows


def test_batches_merge_to_the_latest_versions_and_resume(spark, small_tables):
    sales = read_sales(spark, table_path(small_tables, "sales_feed"))
    few_days = sales.where(F.to_date("insert_timestamp_utc") <= "2024-12-31")
    root = tempfile.mkdtemp(prefix="dailygrid-upsert-") + "/latest"
    merged = rows_of(apply_batches(spark, few_days, root))
    assert same_rows(merged, rows_of(latest_per_key(few_days)))
    assert set(applied_batches(spark, root)) == set(ingestion_batches(few_days))
    again = rows_of(apply_batches(spark, few_days, root))
    assert same_rows(again, merged) and len(published_versions(spark, root)) == 1
    # The rest of the feed resumes on the same table and ends at the latest versions of all of it.
    assert same_rows(rows_of(apply_batches(spark, sales, root)), rows_of(latest_per_key(sales)))


def _sale(order, day, sales, stamp):
    return (1, order, date(2025, 1, day), sales, stamp and datetime(2025, 1, stamp))


def test_late_days_and_grown_days_are_merged_and_a_stop_loses_nothing(spark, monkeypatch):
    def feed(*rows):
        table = [(sku, order, sales, day, stamp) for sku, order, day, sales, stamp in rows]
        return spark.createDataFrame(table, "sku_id long, order_id string, sales long, orderdate_utc date, insert_timestamp_utc timestamp_ntz")

    root = tempfile.mkdtemp(prefix="dailygrid-upsert-") + "/latest"
    first = [_sale("a", 1, 1, 2), _sale("b", 1, 5, None)]
    apply_batches(spark, feed(*first), root)
    # A new day after the batch without a stamp, and one more row for a day that was merged before.
    second = [*first, _sale("a", 1, 2, 3), _sale("c", 2, 7, 2)]
    with monkeypatch.context() as stopped:
        stopped.setattr(incremental, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            apply_batches(spark, feed(*second), root)
    assert {(r.order_id, r.sales) for r in read_target(spark, root).collect()} == {("a", 1), ("b", 5)}
    found = apply_batches(spark, feed(*second), root)
    assert {(r.order_id, r.sales) for r in found.collect()} == {("a", 2), ("b", 5), ("c", 7)}


def test_stream_in_several_batches_equals_batch_results_and_restarts(spark, small_tables):
    products = read_products(spark, table_path(small_tables, "product_catalog"))
    sales = read_sales(spark, table_path(small_tables, "sales_feed"))
    landing = tempfile.mkdtemp(prefix="dailygrid-landing-")
    # Four files in shuffled order, so corrections arrive in later micro-batches.
    sales.orderBy(F.rand(seed=5)).repartition(4).write.mode("overwrite").parquet(landing + "/feed")
    root = tempfile.mkdtemp(prefix="dailygrid-stream-")
    stream_daily_totals(sales_file_stream(spark, landing + "/feed"), root, products=products)
    expected_totals = rows_of(daily_quantities(sales))
    assert same_rows(rows_of(streamed_totals(spark, root)), expected_totals)
    assert same_rows(rows_of(streamed_report(spark, root)), rows_of(daily_revenue(products, sales)))
    assert len(published_versions(spark, f"{root}/state")) == 1
    stream_daily_totals(sales_file_stream(spark, landing + "/feed"), root, products=products)
    assert same_rows(rows_of(streamed_totals(spark, root)), expected_totals)
