"""Feed profiles: approximate ones against exact counts, and version histories."""

from datetime import date, datetime

from pyspark.sql import functions as F

from dailygrid import tasks
from dailygrid.plans import feed_profiles
from dailygrid.plans.report import daily_quantities
from dailygrid.schemas import SALES_SCHEMA
from dailygrid.sources.tables import read_sales, table_path
from tests.helpers import rows_of


def test_approximate_distinct_counts_within_five_percent(spark, small_tables):
    sales = read_sales(spark, table_path(small_tables, "sales_feed"))
    exact = {
        r[0]: r[1]
        for r in sales.where(F.col("orderdate_utc").between("2025-01-01", "2025-01-31"))
        .groupBy("orderdate_utc").agg(F.count_distinct("order_id")).collect()
    }
    approx = {r[0]: r[1] for r in tasks.approx_distinct_orders_per_day(spark, small_tables).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    rows, keys = tasks.approx_distinct_sales_keys(spark, small_tables).collect()[0]
    assert rows == sales.count()
    exact_keys = sales.select("sku_id", "order_id", "orderdate_utc").distinct().count()
    assert abs(keys - exact_keys) <= 0.05 * exact_keys


def test_quantiles_are_within_one_percent_of_rank(spark, small_tables):
    sales = read_sales(spark, table_path(small_tables, "sales_feed"))
    values = {}
    for r in daily_quantities(sales).where("sales IS NOT NULL").collect():
        values.setdefault(r["orderdate_utc"], []).append(r["sales"])
    for day, skus, *quantiles in tasks.approx_daily_units_quantiles(spark, small_tables).collect():
        ordered = sorted(values[day])
        assert skus == len(ordered)
        for q, got in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
            exact_rank = -(-q * skus // 1)
            assert any(abs(rank - exact_rank) <= max(1, 0.01 * skus) for rank in ranks)


def test_versions_are_told_apart_by_one_sort(spark, capsys):
    day, noon, later = date(2025, 1, 1), datetime(2025, 1, 1, 12), datetime(2025, 1, 2)
    rows = [(1, "a", 5, day, noon), (1, "a", 5, day, noon), (1, "a", None, day, noon), (1, "a", None, day, None), (1, "a", None, day, None)]
    rows += [(2, "a", 3, day, noon), (2, "a", 3, day, later), (3, "a", None, day, None), (3, "a", None, day, None)]
    sales = spark.createDataFrame(rows, SALES_SCHEMA)
    history = feed_profiles.key_version_history(sales)
    assert sorted(rows_of(history)) == [(1, "a", day, 3, noon, noon, 5, True), (2, "a", day, 2, noon, later, 3, False)]
    assert rows_of(feed_profiles.superseded_versions(sales)) == [(day, 9, 3, 3, 3)]
    capsys.readouterr()
    history.explain()
    plan = capsys.readouterr().out
    # Hash tables would hold every row of a task, several times over.
    assert plan.count("- Sort [") == 1 and "HashAggregate" not in plan
