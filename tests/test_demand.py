"""Demand series, histories and sketches against plain Python versions of their definitions."""

import itertools
import math
import tempfile
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from dailygrid.plans import baskets, demand, history, sketches
from dailygrid.plans.report import daily_revenue, in_period_latest_sales
from dailygrid.operators.period import ingested_before
from dailygrid.sources.tables import read_periods, read_products, read_sales, table_path
from dailygrid.streaming import baskets as basket_stream
from dailygrid.streaming.totals import sales_file_stream
from tests.helpers import duckdb_rows, rows_of, same_rows


@pytest.fixture(scope="module")
def products(spark, small_tables):
    return read_products(spark, table_path(small_tables, "product_catalog"))


@pytest.fixture(scope="module")
def sales(spark, small_tables):
    return read_sales(spark, table_path(small_tables, "sales_feed"))


def best_cuts(units, least):
    """All ways to cut one series, compared one by one."""
    days, found = len(units), []
    cut_cost = 2 * math.log(days) * np.var(units)
    for n in range(days // least):
        for cuts in itertools.combinations(range(least, days - least + 1), n):
            borders = [0, *cuts, days]
            if min(np.diff(borders)) >= least:
                cost = sum(((units[a:b] - units[a:b].mean()) ** 2).sum() for a, b in itertools.pairwise(borders)) + n * cut_cost
                found.append((cost, n, cuts))
    least_cost = min(found)[0]
    return min((n, cuts) for cost, n, cuts in found if cost <= least_cost * (1 + 1e-9) + 1e-9)[1]


def test_shifts_are_the_cheapest_cuts():
    rng = np.random.default_rng(1)
    levels = np.repeat(rng.integers(0, 12, (60, 4)), 5, 1)
    units = np.concatenate([rng.poisson(levels), levels, np.zeros((1, 20), int), np.tile([0, 0, 0, 1, 1, 1], (1, 4))[:, :20]])
    found = demand.shift_days(units, 3)
    for row, cuts in zip(units, found, strict=True):
        assert tuple(np.flatnonzero(cuts)) == best_cuts(row, 3)


def test_shift_levels_and_short_periods(spark):
    # Made-up sales: one product sells 2 units a day, then 9; another one never sells.
    products = spark.createDataFrame([(1, 1.0), (1, 2.0), (2, 1.0)], "sku_id long, price double")
    rows = [(1, f"o{d}", 2 if d < 15 else 9, date(2025, 1, d), datetime(2025, 1, d)) for d in range(1, 32)]
    sales = spark.createDataFrame(rows, "sku_id long, order_id string, sales long, orderdate_utc date, insert_timestamp_utc timestamp_ntz")
    assert rows_of(demand.demand_shifts(products, sales)) == [(1, date(2025, 1, 15), 2.0, 9.0)]
    assert demand.demand_shifts(products, sales, "2025-01-10", "2025-01-22").count() == 0
    assert demand.demand_shifts(products, sales, "2025-01-10", "2025-01-02").count() == 0
    assert demand.idle_stretches(products, sales, "2025-01-10", "2025-01-02").count() == 0
    assert sorted(rows_of(demand.idle_stretches(products, sales))) == [(1, None, None, 0), (2, date(2025, 1, 1), date(2025, 1, 31), 31)]


def test_forecast_beats_last_week_and_ignores_later_rows(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    products, sales = (read(spark, table_path(tables, name)) for read, name in ((read_products, "product_catalog"), (read_sales, "sales_feed")))
    found = demand.demand_forecast(products, sales, date(2025, 2, 1)).collect()
    assert len(found) == 5 * products.select("sku_id").distinct().count()
    assert sum(abs(r.forecast - r.sales) for r in found) <= 0.85 * sum(abs(r.last_week - r.sales) for r in found)
    known = sales.where("orderdate_utc < '2025-02-01' and insert_timestamp_utc < '2025-02-01'")
    again = {(r.sku_id, r.date_id): r.forecast for r in demand.demand_forecast(products, known, date(2025, 2, 1)).collect()}
    assert again == {(r.sku_id, r.date_id): r.forecast for r in found}


@pytest.mark.parametrize("share", [1 / 50_000, 0.01])
def test_frequent_baskets_equal_brute_force(sales, share):
    held = defaultdict(set)
    for row in in_period_latest_sales(sales).where("sales > 0").collect():
        held[row.order_id].add(row.sku_id)
    counts = Counter(s for items in held.values() for size in range(3, len(items) + 1) for s in itertools.combinations(sorted(items), size))
    least = max(2, share * len(held))
    expected = sorted((",".join(map(str, s)), len(s), n) for s, n in counts.items() if n >= least)
    assert sorted(rows_of(baskets.frequent_baskets(sales, share=share))) == expected
    assert baskets.frequent_baskets(sales.limit(0)).count() == 0


def test_period_figures_are_near_the_exact_ones(spark, sales, small_tables):
    periods = read_periods(spark, table_path(small_tables, "report_periods"))
    found = {r.period_id: r for r in sketches.period_figures(sketches.daily_summaries(sales), periods).collect()}
    for period in periods.collect():
        rows = in_period_latest_sales(sales, period.period_start, period.period_end).where("sales > 0").collect()
        row, sizes = found.pop(period.period_id), Counter()
        for r in rows:
            sizes[r.order_id, r.orderdate_utc] += r.sales
        assert row.baskets == pytest.approx(len({r.order_id for r in rows}), rel=0.05)
        assert row.products == pytest.approx(len({r.sku_id for r in rows}), rel=0.05)
        ordered = sorted(sizes.values())
        for name, q in sketches.QUANTILES.items():
            if not ordered:
                assert row[name] is None
                continue
            wanted, near = math.ceil(q * len(ordered)), max(1, 0.01 * len(ordered))
            assert any(value == row[name] and abs(place - wanted) <= near for place, value in enumerate(ordered, 1))
    assert not found


def test_report_as_known_equals_a_build_at_that_moment(spark, products, sales):
    stamped = sales.where("insert_timestamp_utc is not null")
    moment = datetime(2025, 1, 20, 12)
    then = history.report_as_known(products, history.units_history(stamped), moment)
    assert same_rows(rows_of(then), rows_of(daily_revenue(products, ingested_before(stamped, datetime(2025, 1, 20, 12, 0, 0, 1)))))


def test_baskets_follow_a_stream_in_many_batches(spark, products, sales, small_tables):
    folder = tempfile.mkdtemp(prefix="dailygrid-baskets-")
    sales.orderBy(F.rand(seed=3)).repartition(3).write.parquet(folder + "/feed")
    stream = sales_file_stream(spark, folder + "/feed")
    basket_stream.stream_baskets(stream, products, folder + "/out")
    expected = duckdb_rows(small_tables, basket_stream.BASKET_FIGURES_SQL)
    assert same_rows(rows_of(basket_stream.streamed_baskets(spark, folder + "/out")), expected, 4)
    # One more correction after a restart touches one basket only.
    fix = sales.where("sales > 0").limit(1).withColumn("sales", F.lit(0).cast("long")).withColumn("insert_timestamp_utc", F.lit("2026-01-01").cast("timestamp_ntz"))
    (basket,) = [r.order_id for r in fix.collect()]
    fix.write.mode("append").parquet(folder + "/feed")
    basket_stream.stream_baskets(sales_file_stream(spark, folder + "/feed"), products, folder + "/out")
    now = {r.order_id: tuple(r) for r in basket_stream.streamed_baskets(spark, folder + "/out").collect()}
    changed = [r[0] for r in expected if not same_rows([now[r[0]]], [r], 4)]
    assert len(now) == len(expected) and changed == [basket]
