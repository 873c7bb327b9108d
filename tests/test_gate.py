"""Checks that must find planted defects, and publishing behind them."""

import tempfile
from datetime import date, datetime

import pytest

from dailygrid.plans import gate
from dailygrid.plans.checks import reconcile
from dailygrid.plans.publish import publish, read_published
from dailygrid.schemas import PRODUCT_SCHEMA, REPORT_SCHEMA, SALES_SCHEMA
from tests.helpers import rows_of

DAY, NOON = date(2025, 1, 1), datetime(2025, 1, 1, 12)


def test_reconcile_names_each_planted_difference(spark):
    def report(*rows):
        return spark.createDataFrame([(sku, DAY, price, units, revenue) for sku, price, units, revenue in rows], REPORT_SCHEMA)

    left = report(("1", 2.0, 1, 2.0), ("2", 2.0, 1, 2.0), ("3", 2.0, 1, 2.0), ("4", 2.0, 1, 2.0), ("5", None, 1, None), ("6", 1.0, 1, 1.0))
    right = report(("1", 2.0, 1, 2.005), ("2", 3.0, 1, 2.0), ("3", 2.0, 2, 2.0), ("4", 2.0, 1, 2.5), ("5", None, 1, None), ("5", None, 1, None), ("7", 1.0, 1, 1.0))
    found = {r.sku_id: (r.issue, r.left_rows, r.right_rows) for r in reconcile(left, right).collect()}
    assert found == {"2": ("price", 1, 1), "3": ("sales", 1, 1), "4": ("revenue", 1, 1), "5": ("count", 1, 2), "6": ("count", 1, 0), "7": ("count", 0, 1)}
    assert reconcile(left, left, tol=0).isEmpty()


def test_checked_report_sets_doubtful_rows_aside_and_a_failed_check_keeps_the_old_report(spark, monkeypatch):
    products = spark.createDataFrame([(1, "a", 2.0, NOON), (1, "a", 2.0, NOON), (2, "b", 1.0, NOON), (2, "b", 3.0, NOON)], PRODUCT_SCHEMA)
    sales = spark.createDataFrame([(1, "x", 5, DAY, NOON), (2, "x", 7, DAY, NOON), (3, "x", 9, DAY, None), (1, "y", None, DAY, None)], SALES_SCHEMA)
    root = tempfile.mkdtemp(prefix="dailygrid-gate-")
    assert gate.checked_report_job(products, sales, root, DAY, DAY, NOON) == 1
    assert rows_of(read_published(spark, f"{root}/report")) == [("1", DAY, 2.0, 5, 10.0, NOON)]
    aside = {(r.sku_id, r.sales, r.reason) for r in read_published(spark, f"{root}/sales_aside").collect()}
    assert aside == {(2, 7, "product_listed_more_than_once"), (3, 9, "unknown_product")}
    assert read_published(spark, f"{root}/products_aside").count() == 2
    build = gate.daily_revenue
    monkeypatch.setattr(gate, "daily_revenue", lambda *given: build(*given).selectExpr("sku_id", "date_id", "price", "sales + 1 as sales", "revenue"))
    with pytest.raises(ValueError, match="22 units, the feed has 21"):
        gate.checked_report_job(products, sales, root, DAY, DAY, NOON)
    assert rows_of(read_published(spark, f"{root}/report"))[0][3] == 5


def test_export_differences_match_each_listing_once(spark):
    products = spark.createDataFrame([(1, None, 2.0, NOON), (2, "b", 1.0, None), (2, "b", 1.0, None), (3, "c", None, None)], PRODUCT_SCHEMA)
    # Made-up export text: an offset, a leading zero, a missing copy and values that can't be read.
    texts = [("01", "", "2.00", "2025-01-01T13:00:00+01:00"), ("2", "b", "1", ""), ("3", "c", "nan", ""), ("4", "d", "1", ""), ("5x", "e", "1", "")]
    records = spark.createDataFrame([("f.csv", n, *t) for n, t in enumerate(texts, 1)], "source_file string, record_no long, sku_id string, sku_description string, price string, insert_timestamp_utc string")
    assert sorted(rows_of(gate.export_differences(products, records))) == [(2, 2, 1, 1), (3, 1, 1, 0), (4, 0, 1, 0)]
    assert rows_of(gate.unreadable_listings(records)) == [("f.csv", 5, "5x")]


def test_catalog_table_takes_the_columns_of_a_new_query(spark):
    root = tempfile.mkdtemp(prefix="dailygrid-pub-") + "/table"
    publish(spark.range(3), root, table="published_columns")
    publish(spark.range(2).selectExpr("id as n", "'x' as word"), root, table="published_columns")
    assert sorted(rows_of(spark.table("published_columns"))) == [(0, "x"), (1, "x")]
    spark.sql("DROP VIEW published_columns")
