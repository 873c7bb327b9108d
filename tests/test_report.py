"""The dense report on a hand-computed fixture and on edge periods."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from dailygrid.plans import checks
from dailygrid.plans.report import daily_revenue, daily_revenue_frame, multi_period_revenue
from dailygrid.plans.report_sql import daily_revenue_sql
from dailygrid.schemas import PRODUCT_SCHEMA, REPORT_SCHEMA, SALES_SCHEMA
from dailygrid.sources.tables import read_products, read_sales, table_path
from tests.helpers import rows_of, same_rows


def ts(text):
    return datetime.fromisoformat(text)


# Made-up catalog and feed: corrections, replays, ties, late rows, out-of-period
# rows and an unknown SKU, with totals worked out by hand.
PRODUCTS = [
    (2, "two", 2.5, ts("2025-01-01T00:00:00")),
    (10, "ten", 0.25, ts("2025-01-01T00:00:00")),
    (795220, "never sold", 10.0, ts("2025-01-01T00:00:00")),
]
SALES = [
    (2, "o1", 3, date(2025, 1, 1), ts("2025-01-01T10:00:00")),
    (2, "o1", 5, date(2025, 1, 1), ts("2025-01-02T10:00:00")),
    (2, "o1", 5, date(2025, 1, 1), ts("2025-01-02T10:00:00")),
    (2, "o2", 1, date(2025, 1, 1), ts("2025-01-01T11:00:00")),
    (2, "o1", 4, date(2025, 1, 31), ts("2025-03-01T00:00:00")),
    (10, "o3", 7, date(2024, 12, 31), ts("2025-01-01T00:00:00")),
    (10, "o4", 8, date(2025, 2, 1), ts("2025-02-01T00:00:00")),
    (10, "o5", 9, date(2025, 1, 15), ts("2025-01-15T00:00:00")),
    (10, "o5", 0, date(2025, 1, 15), ts("2025-01-16T00:00:00")),
    (10, "o6", 2, date(2025, 1, 20), ts("2025-01-20T00:00:00")),
    (10, "o6", 6, date(2025, 1, 20), ts("2025-01-20T00:00:00")),
    (99, "o7", 5, date(2025, 1, 10), ts("2025-01-10T00:00:00")),
]


@pytest.fixture()
def fixture_tables(spark):
    return spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA), spark.createDataFrame(SALES, SALES_SCHEMA)


def test_hand_computed_fixture(fixture_tables):
    products, sales = fixture_tables
    report = daily_revenue(products, sales)
    assert [(f.name, f.dataType) for f in report.schema] == [
        (f.name, f.dataType) for f in REPORT_SCHEMA
    ]
    rows = rows_of(report)
    assert len(rows) == 93
    assert sum(r[3] for r in rows) == 16
    assert sum(r[4] for r in rows) == pytest.approx(26.5)
    nonzero = sorted(r for r in rows if r[3] != 0)
    assert nonzero == [
        ("10", date(2025, 1, 20), 0.25, 6, 1.5),
        ("2", date(2025, 1, 1), 2.5, 6, 15.0),
        ("2", date(2025, 1, 31), 2.5, 4, 10.0),
    ]


def test_sql_form_matches_dataframe_form(spark, fixture_tables):
    products, sales = fixture_tables
    for start, end in [("2025-01-01", "2025-01-31"), ("2024-02-01", "2024-02-29"), ("2025-01-01", "2025-12-31")]:
        assert same_rows(
            rows_of(daily_revenue(products, sales, start, end)),
            rows_of(daily_revenue_sql(spark, products, sales, start, end)),
        )


@pytest.mark.parametrize(
    "start,end,days",
    [("2025-01-31", "2025-01-01", 0), ("2025-01-05", "2025-01-05", 1), ("2024-02-01", "2024-02-29", 29), ("2025-01-01", "2025-12-31", 365)],
)
def test_period_lengths(fixture_tables, start, end, days):
    products, sales = fixture_tables
    assert daily_revenue(products, sales, start, end).count() == 3 * days


def test_repeated_product_null_price_and_null_quantity(spark):
    # Made-up rows: SKU 1 listed twice, SKU 3 without a price, a day whose only sale has no quantity.
    products = spark.createDataFrame(
        [(1, "a", 2.0, None), (1, "a again", 3.0, None), (3, "c", None, None)], PRODUCT_SCHEMA
    )
    sales = spark.createDataFrame(
        [
            (1, "x", 4, date(2025, 1, 2), ts("2025-01-02T00:00:00")),
            (3, "y", 5, date(2025, 1, 2), ts("2025-01-02T00:00:00")),
            (3, "z", None, date(2025, 1, 3), ts("2025-01-03T00:00:00")),
        ],
        SALES_SCHEMA,
    )
    rows = rows_of(daily_revenue(products, sales, "2025-01-01", "2025-01-03"))
    assert len(rows) == 9
    assert sorted(r for r in rows if r[0] == "1" and r[1] == date(2025, 1, 2)) == [
        ("1", date(2025, 1, 2), 2.0, 4, 8.0),
        ("1", date(2025, 1, 2), 3.0, 4, 12.0),
    ]
    assert ("3", date(2025, 1, 2), None, 5, None) in rows
    assert ("3", date(2025, 1, 3), None, 0, None) in rows


def test_no_sales_gives_zero_grid_and_no_products_gives_nothing(spark):
    products = spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA)
    empty_sales = spark.createDataFrame([], SALES_SCHEMA)
    rows = rows_of(daily_revenue(products, empty_sales))
    assert len(rows) == 93 and all(r[3] == 0 for r in rows)
    empty_products = spark.createDataFrame([], PRODUCT_SCHEMA)
    assert daily_revenue(empty_products, spark.createDataFrame(SALES, SALES_SCHEMA)).count() == 0


def test_result_does_not_depend_on_row_order_or_partitioning(spark, small_tables):
    products = read_products(spark, table_path(small_tables, "product_catalog"))
    sales = read_sales(spark, table_path(small_tables, "sales_feed"))
    baseline = rows_of(daily_revenue(products, sales))
    shuffled = sales.repartition(7).orderBy(F.rand(seed=3))
    assert same_rows(rows_of(daily_revenue(products.repartition(3), shuffled)), baseline)


def test_plan_stays_in_the_jvm_and_pushes_the_period_filter(spark, small_tables):
    products = read_products(spark, table_path(small_tables, "product_catalog"))
    sales = read_sales(spark, table_path(small_tables, "sales_feed"))
    plan = daily_revenue_frame(products, sales)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "PushedFilters: [IsNotNull(orderdate_utc), GreaterThanOrEqual(orderdate_utc,2025-01-01)" in plan
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_multi_period_matches_single_period_reports(spark, fixture_tables):
    products, sales = fixture_tables
    periods = spark.createDataFrame(
        [(1, "jan", date(2025, 1, 1), date(2025, 1, 31)), (2, "inverted", date(2025, 1, 31), date(2025, 1, 1)), (3, "leap", date(2024, 2, 1), date(2024, 2, 29))],
        "period_id bigint, period_name string, period_start date, period_end date",
    )
    multi = rows_of(multi_period_revenue(products, sales, periods))
    for pid, start, end in [(1, "2025-01-01", "2025-01-31"), (3, "2024-02-01", "2024-02-29")]:
        single = rows_of(daily_revenue(products, sales, start, end))
        assert same_rows([r[1:] for r in multi if r[0] == pid], single)
    assert not [r for r in multi if r[0] == 2]


def test_output_contract_finds_planted_defects(spark, small_tables):
    products = read_products(spark, table_path(small_tables, "product_catalog"))
    report = daily_revenue(products, read_sales(spark, table_path(small_tables, "sales_feed")))

    def violated(rows):
        return {r[0] for r in checks.output_contract(products, rows).collect() if r[1]}

    assert violated(report) == set()
    assert "schema" in violated(report.withColumn("extra", F.lit(1)))
    assert {"schema", "sales_not_null"} <= violated(report.drop("sales"))
    assert "revenue_formula" in violated(report.withColumn("revenue", F.col("revenue") + 1))


def test_surplus_rows_count_copies(spark):
    first = spark.createDataFrame([(1, None), (1, None), (2, "a"), (3, "b")], "x int, y string")
    second = spark.createDataFrame([(1, None), (2, "a"), (3, "c")], "x int, y string")
    assert sorted(rows_of(checks.surplus_rows(first, second)), key=str) == [
        ("first", 1, None, 1),
        ("first", 3, "b", 1),
        ("second", 3, "c", 1),
    ]
