"""Distributed data checks on a built report.

Each check returns a DataFrame of findings (empty, or all zeros, on a correct
report) that can gate a publish.  None collects rows to the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dailygrid.functions.dates import as_date_column
from dailygrid.operators.grid import product_day_grid
from dailygrid.plans.report import (
    DAILY_QUANTITY_TOTALS_SQL,
    DAILY_REVENUE_REPORT_SQL,
    daily_quantities,
)
from dailygrid.schemas import DEFAULT_END, DEFAULT_START, REPORT_SCHEMA

CELL = ["sku_id", "date_id"]


def reconcile(left: DataFrame, right: DataFrame, tol: float = 0.01) -> DataFrame:
    """Cells where two builds of the report disagree.

    Rows are grouped by (sku_id, date_id) and paired within a group in ascending
    (price, sales), NULL first.  issue is the first that applies: 'count' when
    the sides have different row counts, 'price' or 'sales' when a pair differs
    (NULL equals only NULL), 'revenue' when a pair differs by more than ``tol``
    or only one side is NULL.  At ``tol = 0`` it checks that a re-run is exact.
    """
    pair_order = Window.partitionBy(*CELL).orderBy(
        F.col("price").asc_nulls_first(), F.col("sales").asc_nulls_first()
    )

    def numbered(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            *CELL,
            F.row_number().over(pair_order).alias("_pair"),
            F.lit(True).alias(f"{side}_row"),
            F.col("price").alias(f"{side}_price"),
            F.col("sales").alias(f"{side}_sales"),
            F.col("revenue").alias(f"{side}_revenue"),
        )

    pairs = numbered(left, "l").join(numbered(right, "r"), [*CELL, "_pair"], "full")
    revenue_off = ~F.col("l_revenue").eqNullSafe(F.col("r_revenue")) & (
        F.col("l_revenue").isNull()
        | F.col("r_revenue").isNull()
        | (F.abs(F.col("l_revenue") - F.col("r_revenue")) > F.lit(tol))
    )
    per_cell = pairs.groupBy(*CELL).agg(
        F.count("l_row").alias("left_rows"),
        F.count("r_row").alias("right_rows"),
        F.max(~F.col("l_price").eqNullSafe(F.col("r_price"))).alias("_price"),
        F.max(~F.col("l_sales").eqNullSafe(F.col("r_sales"))).alias("_sales"),
        F.max(revenue_off).alias("_revenue"),
    )
    issue = (
        F.when(F.col("left_rows") != F.col("right_rows"), "count")
        .when(F.col("_price"), "price")
        .when(F.col("_sales"), "sales")
        .when(F.col("_revenue"), "revenue")
    )
    found = per_cell.select(*CELL, issue.alias("issue"), "left_rows", "right_rows")
    return found.where(F.col("issue").isNotNull())


def grid_coverage(
    products: DataFrame,
    report: DataFrame,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
) -> DataFrame:
    """Cells expected but not found exactly once, and cells found but not expected.

    Expected cells are each distinct product SKU, as decimal text, on each day.
    """
    expected = product_day_grid(
        products.select(F.col("sku_id").cast("string").alias("sku_id")).distinct(),
        start,
        end,
        columns=("sku_id",),
    ).withColumn("expected", F.lit(True))
    found = report.groupBy(*CELL).agg(F.count(F.lit(1)).alias("found"))
    return (
        expected.join(found, CELL, "full")
        .select(
            *CELL,
            F.coalesce(F.col("expected"), F.lit(False)).alias("expected"),
            F.coalesce(F.col("found"), F.lit(0).cast("bigint")).alias("found"),
        )
        .where(~F.col("expected") | (F.col("found") != 1))
    )


def quantity_conservation(
    products: DataFrame,
    sales: DataFrame,
    report: DataFrame,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
) -> DataFrame:
    """Cells whose report units differ from the deduplicated in-period units, with a reason.

    reason is 'unknown_sku' for a SKU missing from the products, 'repeated_product'
    for a SKU listed more than once (its units are counted once per listing),
    else 'other', which a correct report never shows.
    """
    inputs = daily_quantities(sales, start, end).select(
        "sku_id", F.col("orderdate_utc").alias("date_id"), F.col("sales").alias("input_units")
    )
    outputs = report.groupBy(F.col("sku_id").cast("bigint").alias("sku_id"), "date_id").agg(
        F.sum("sales").alias("output_units")
    )
    listings = products.groupBy("sku_id").agg(F.count(F.lit(1)).alias("_listings"))
    cells = inputs.join(outputs, CELL, "full").select(
        *CELL,
        F.coalesce(F.col("input_units"), F.lit(0).cast("bigint")).alias("input_units"),
        F.coalesce(F.col("output_units"), F.lit(0).cast("bigint")).alias("output_units"),
    )
    reason = (
        F.when(F.col("_listings").isNull(), "unknown_sku")
        .when(F.col("_listings") > 1, "repeated_product")
        .otherwise("other")
    )
    return (
        cells.where(F.col("input_units") != F.col("output_units"))
        .join(listings, "sku_id", "left")
        .select(*CELL, "input_units", "output_units", reason.alias("reason"))
    )


OUTPUT_RULES = (
    "schema",
    "sku_text",
    "date_in_period",
    "sales_not_null",
    "price_from_product",
    "revenue_formula",
)


def output_contract(
    products: DataFrame,
    report: DataFrame,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
) -> DataFrame:
    """One row per rule with the number of violating rows; all zeros for a correct report."""
    actual = [(f.name, f.dataType) for f in report.schema.fields]
    expected = [(f.name, f.dataType) for f in REPORT_SCHEMA.fields]
    schema_violation = int(actual != expected)
    # A missing column breaks the schema rule and counts as null in the others.
    rows = report.select(
        *[
            F.col(f.name) if f.name in report.columns else F.lit(None).cast(f.dataType).alias(f.name)
            for f in REPORT_SCHEMA.fields
        ]
    )
    sku = F.col("sku_id").cast("string")
    canonical = sku.rlike(r"^-?(0|[1-9][0-9]*)$") & sku.try_cast("bigint").isNotNull()
    expected_revenue = F.col("price") * F.col("sales")
    revenue_ok = F.when(
        F.col("revenue").isNull() | expected_revenue.isNull(),
        F.col("revenue").isNull() & expected_revenue.isNull(),
    ).otherwise(
        F.abs(F.col("revenue") - expected_revenue) <= F.lit(1e-9) * F.abs(expected_revenue)
    )
    # Distinct (SKU, price) pairs, so each report row matches at most once.
    priced_skus = products.select(
        F.col("sku_id").alias("_p_sku"), F.col("price").alias("_p_price")
    ).distinct()
    checked = rows.join(
        priced_skus,
        (sku.try_cast("bigint") == F.col("_p_sku")) & F.col("price").eqNullSafe(F.col("_p_price")),
        "left",
    )
    in_period = F.col("date_id").between(as_date_column(start), as_date_column(end))
    counts = checked.agg(
        F.count_if(~F.coalesce(canonical, F.lit(False))).alias("sku_text"),
        F.count_if(~F.coalesce(in_period, F.lit(False))).alias("date_in_period"),
        F.count_if(F.col("sales").isNull()).alias("sales_not_null"),
        F.count_if(F.col("_p_sku").isNull()).alias("price_from_product"),
        F.count_if(~F.coalesce(revenue_ok, F.lit(False))).alias("revenue_formula"),
    )
    measured = {
        "schema": F.lit(schema_violation),
        "sku_text": F.col("sku_text"),
        "date_in_period": F.col("date_in_period"),
        "sales_not_null": F.col("sales_not_null"),
        "price_from_product": F.col("price_from_product"),
        "revenue_formula": F.col("revenue_formula"),
    }
    rules = F.array(
        *[
            F.struct(F.lit(rule).alias("rule"), measured[rule].cast("bigint").alias("violations"))
            for rule in OUTPUT_RULES
        ]
    )
    return counts.select(F.explode(rules).alias("r")).select("r.rule", "r.violations")


def table_differences(first: DataFrame, second: DataFrame) -> DataFrame:
    """Row counts of two tables and the rows of either without an equal row in the other.

    Rows are compared on every column, NULL equal to NULL, with multiplicity:
    one grouping over both tables counts each distinct row on each side.
    """
    columns = first.columns
    tagged = first.select(*columns, F.lit(1).alias("_side")).unionByName(
        second.select(*columns, F.lit(2).alias("_side"))
    )
    per_row = tagged.groupBy(*columns).agg(
        F.count_if(F.col("_side") == 1).alias("_first"),
        F.count_if(F.col("_side") == 2).alias("_second"),
    )
    return per_row.agg(
        F.coalesce(F.sum("_first"), F.lit(0).cast("bigint")).alias("rows_first"),
        F.coalesce(F.sum("_second"), F.lit(0).cast("bigint")).alias("rows_second"),
        F.coalesce(F.sum(F.abs(F.col("_first") - F.col("_second"))), F.lit(0).cast("bigint")).alias(
            "differing_rows"
        ),
    )


# Reference statements in DuckDB SQL over the stored tables, for January 2025.

def _with_report(select: str) -> str:
    return (
        f"WITH report AS ({DAILY_REVENUE_REPORT_SQL}), "
        f"totals AS ({DAILY_QUANTITY_TOTALS_SQL}) {select}"
    )


GRID_COVERAGE_SQL = _with_report(
    """
    , expected AS (
        SELECT CAST(p.sku_id AS VARCHAR) AS sku_id, CAST(d.d AS DATE) AS date_id
        FROM (SELECT DISTINCT sku_id FROM product_catalog) p,
             generate_series(DATE '2025-01-01', DATE '2025-01-31', INTERVAL 1 DAY) AS d(d)),
    found AS (SELECT sku_id, date_id, COUNT(*) AS found FROM report GROUP BY ALL)
    SELECT COALESCE(e.sku_id, f.sku_id) AS sku_id, COALESCE(e.date_id, f.date_id) AS date_id,
           e.sku_id IS NOT NULL AS expected, COALESCE(f.found, 0) AS found
    FROM expected e FULL JOIN found f ON e.sku_id = f.sku_id AND e.date_id = f.date_id
    WHERE e.sku_id IS NULL OR COALESCE(f.found, 0) <> 1
    """
)

QUANTITY_CONSERVATION_SQL = _with_report(
    """
    , out_units AS (SELECT CAST(sku_id AS BIGINT) AS sku_id, date_id, SUM(sales) AS units
                    FROM report GROUP BY ALL),
    cells AS (
        SELECT COALESCE(t.sku_id, o.sku_id) AS sku_id, COALESCE(t.orderdate_utc, o.date_id) AS date_id,
               CAST(COALESCE(t.sales, 0) AS BIGINT) AS input_units,
               CAST(COALESCE(o.units, 0) AS BIGINT) AS output_units
        FROM totals t FULL JOIN out_units o ON t.sku_id = o.sku_id AND t.orderdate_utc = o.date_id),
    listings AS (SELECT sku_id, COUNT(*) AS n FROM product_catalog GROUP BY sku_id)
    SELECT c.sku_id, c.date_id, c.input_units, c.output_units,
           CASE WHEN l.n IS NULL THEN 'unknown_sku' WHEN l.n > 1 THEN 'repeated_product'
                ELSE 'other' END AS reason
    FROM cells c LEFT JOIN listings l ON l.sku_id = c.sku_id
    WHERE c.input_units <> c.output_units
    """
)

OUTPUT_CONTRACT_SQL = """
SELECT * FROM (VALUES ('schema', 0), ('sku_text', 0), ('date_in_period', 0),
                      ('sales_not_null', 0), ('price_from_product', 0), ('revenue_formula', 0))
    AS t(rule, violations)
"""


def surplus_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """The rows that one of two tables with the same columns holds more often than the other.

    `side` (first or second) says which one, `surplus` how many more copies it has.  NULL equals NULL.
    """
    sides = first.select("*", F.lit(1).alias("_n")).unionByName(second.select("*", F.lit(-1).alias("_n")))
    counted = sides.groupBy(*first.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    side = F.when(F.col("_n") > 0, "first").otherwise("second").alias("side")
    return counted.select(side, *first.columns, F.abs("_n").alias("surplus"))
