"""How the report of a period changed as more of the feed arrived."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dailygrid.functions.dates import period_days
from dailygrid.operators.period import within_period
from dailygrid.schemas import DEFAULT_END, DEFAULT_START, NATURAL_KEY

# The end of January, one week later, the end of February, and the whole feed.
DEFAULT_CUTOFFS = (datetime(2025, 2, 1), datetime(2025, 2, 8), datetime(2025, 3, 1), None)


def report_drift(
    products: DataFrame,
    sales: DataFrame,
    cutoffs: Sequence[datetime | None] = DEFAULT_CUTOFFS,
    start: date | str = DEFAULT_START,
    end: date | str = DEFAULT_END,
) -> DataFrame:
    """Per ingestion cutoff and day: units and revenue of the report, and what changed since the last.

    A build at a cutoff knows the rows stamped before it; a cutoff of None stands for the whole
    feed, rows without a stamp included.  changed_rows counts report rows with other units than at
    the cutoff before; it and units_change are NULL for the first cutoff.

    All builds come from one pass: a sale's latest version at every cutoff is a conditional maximum
    of one aggregate, and only days on which a product sold are priced, since others add nothing.
    """
    version = F.struct("insert_timestamp_utc", "sales")
    moments = [F.lit(c and c.isoformat(sep=" ")).cast("timestamp_ntz") for c in cutoffs]
    known = [
        version if cutoff is None else F.when(F.col("insert_timestamp_utc") < moment, version)
        for cutoff, moment in zip(cutoffs, moments, strict=True)
    ]
    versions = within_period(sales, "orderdate_utc", start, end).groupBy(*NATURAL_KEY).agg(
        *[F.max(k)["sales"].alias(f"at_{i}") for i, k in enumerate(known)]
    )
    totals = versions.groupBy("sku_id", F.col("orderdate_utc").alias("date_id")).agg(
        *[F.coalesce(F.sum(f"at_{i}"), F.lit(0)).alias(f"at_{i}") for i in range(len(cutoffs))]
    )
    builds = [
        F.struct(F.lit(i).alias("build"), F.col(f"at_{i}").alias("units"), F.col(f"at_{max(0, i - 1)}").alias("before"))
        for i in range(len(cutoffs))
    ]
    rows = products.select("sku_id", "price").join(totals, "sku_id").select("date_id", "price", F.inline(F.array(*builds)))
    per_day = rows.groupBy("build", "date_id").agg(
        F.sum("units").alias("units"),
        F.sum(F.col("price") * F.col("units")).alias("revenue"),
        F.sum(F.col("units") - F.col("before")).alias("units_change"),
        F.count_if(F.col("units") != F.col("before")).alias("changed_rows"),
    )
    listed = [F.struct(F.lit(i).alias("build"), m.alias("cutoff")) for i, m in enumerate(moments)]
    frame = products.sparkSession.range(1).select(F.explode(period_days(start, end)).alias("date_id"))
    frame = frame.select("date_id", F.inline(F.array(*listed)))

    def filled(name: str):
        return F.coalesce(F.col(name), F.lit(0))

    return frame.join(per_day, ["build", "date_id"], "left").select(
        "cutoff",
        "date_id",
        filled("units").alias("units"),
        filled("revenue").cast("double").alias("revenue"),
        *[F.when(F.col("build") > 0, filled(c)).alias(c) for c in ("units_change", "changed_rows")],
    )


# Reference statement in DuckDB SQL over the stored tables: a dense report for each cutoff.
REPORT_DRIFT_SQL = """
WITH cutoffs AS (SELECT * FROM (VALUES
    (0, TIMESTAMP '2025-02-01'), (1, TIMESTAMP '2025-02-08'), (2, TIMESTAMP '2025-03-01'), (3, NULL)) AS t(build, cutoff)),
latest AS (
    SELECT build, f.*, ROW_NUMBER() OVER (
        PARTITION BY build, sku_id, order_id, orderdate_utc
        ORDER BY insert_timestamp_utc DESC NULLS LAST, sales DESC NULLS LAST) AS rn
    FROM cutoffs JOIN sales_feed f ON cutoff IS NULL OR insert_timestamp_utc < cutoff),
totals AS (SELECT build, sku_id, orderdate_utc, SUM(sales) AS sales FROM latest WHERE rn = 1 GROUP BY ALL),
listings AS (SELECT ROW_NUMBER() OVER () AS listing, sku_id, price FROM product_catalog),
report AS (
    SELECT c.build, c.cutoff, CAST(d.d AS DATE) AS date_id, listing, price, COALESCE(t.sales, 0) AS sales
    FROM cutoffs c CROSS JOIN listings p
    CROSS JOIN generate_series(DATE '2025-01-01', DATE '2025-01-31', INTERVAL 1 DAY) AS d(d)
    LEFT JOIN totals t ON t.build = c.build AND t.sku_id = p.sku_id AND t.orderdate_utc = CAST(d.d AS DATE)),
compared AS (SELECT *, LAG(sales) OVER (PARTITION BY listing, date_id ORDER BY build) AS before FROM report)
SELECT cutoff, date_id, CAST(SUM(sales) AS BIGINT) AS units, COALESCE(SUM(price * sales), 0) AS revenue,
       CAST(SUM(sales - before) AS BIGINT) AS units_change,
       CASE WHEN build > 0 THEN COUNT(*) FILTER (WHERE sales <> before) END AS changed_rows
FROM compared GROUP BY build, cutoff, date_id
"""
