-- Dense daily revenue for [:period_start, :period_end], stated in Spark SQL.
-- {product} and {sales} are the stored product and sales tables.
-- Same result as the DataFrame report; the steps are:
--   1. latest version per sale (greatest ingestion time, then greatest quantity),
--      after keeping only order days in the period (the day is part of the key);
--   2. units per SKU and day;
--   3. one day -> units map per SKU;
--   4. every product row joined to its map, then exploded into the period's days.
WITH ranked AS (
    SELECT
        sku_id,
        orderdate_utc,
        sales,
        ROW_NUMBER() OVER (
            PARTITION BY sku_id, order_id, orderdate_utc
            ORDER BY insert_timestamp_utc DESC NULLS LAST, sales DESC NULLS LAST
        ) AS version_rank
    FROM {sales}
    WHERE orderdate_utc BETWEEN :period_start AND :period_end
),
daily AS (
    SELECT sku_id, orderdate_utc, SUM(sales) AS sales
    FROM ranked
    WHERE version_rank = 1
    GROUP BY sku_id, orderdate_utc
),
by_sku AS (
    SELECT sku_id, map_from_entries(collect_list(struct(orderdate_utc, sales))) AS units_by_day
    FROM daily
    GROUP BY sku_id
)
SELECT
    CAST(p.sku_id AS STRING) AS sku_id,
    d.date_id,
    p.price,
    COALESCE(try_element_at(b.units_by_day, d.date_id), 0) AS sales,
    p.price * COALESCE(try_element_at(b.units_by_day, d.date_id), 0) AS revenue
FROM {product} p
LEFT JOIN by_sku b ON b.sku_id = p.sku_id
LATERAL VIEW explode(
    CASE WHEN :period_start <= :period_end THEN sequence(:period_start, :period_end) END
) d AS date_id
