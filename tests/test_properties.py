"""Properties of the report over generated feeds, against a plain statement of its rules."""

from datetime import date, datetime, timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from dailygrid.plans.report import daily_revenue
from dailygrid.schemas import PRODUCT_SCHEMA, SALES_SCHEMA
from tests.helpers import rows_of, same_rows

START, END = date(2025, 1, 2), date(2025, 1, 4)
DAYS = [START + timedelta(days=i) for i in range(3)]

sales_rows = st.tuples(
    st.integers(1, 4),
    st.sampled_from(["a", "A", "a "]),
    st.none() | st.integers(-2, 5),
    st.dates(date(2025, 1, 1), date(2025, 1, 5)),
    st.none() | st.integers(1, 4).map(lambda day: datetime(2025, 1, day)),
)
product_rows = st.tuples(st.integers(1, 3), st.none(), st.none() | st.sampled_from([0.0, 1.5, 20.0]), st.none())


def expected_report(products, sales):
    latest = {}
    for sku, order, units, day, stamp in sales:
        rank = (stamp or datetime.min, -(10**9) if units is None else units)
        key = (sku, order, day)
        if key not in latest or rank > latest[key]:
            latest[key] = rank
    units = {}
    for (sku, _, day), (_, sold) in latest.items():
        units[sku, day] = units.get((sku, day), 0) + (0 if sold == -(10**9) else sold)
    return [
        (str(sku), day, price, units.get((sku, day), 0), None if price is None else price * units.get((sku, day), 0))
        for sku, _, price, _ in products
        for day in DAYS
    ]


@settings(max_examples=12, deadline=None, derandomize=True)
@given(products=st.lists(product_rows, max_size=4), sales=st.lists(sales_rows, max_size=25), data=st.data())
def test_report_follows_its_rules_whatever_is_replayed_or_reordered(spark, products, sales, data):
    replayed = data.draw(st.permutations(sales + sales[:5]))
    report = daily_revenue(spark.createDataFrame(products, PRODUCT_SCHEMA), spark.createDataFrame(replayed, SALES_SCHEMA), START, END)
    assert same_rows(rows_of(report), expected_report(products, sales))
