-- Pairs whose latest count is below 30 days of average POS sales.
WITH stock AS (
    SELECT store_id, product_id, snapshot_time, stock_qty FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY snapshot_time DESC) AS rn
        FROM stock_snapshots WHERE stock_qty IS NOT NULL
    ) WHERE rn = 1
),
pos AS (
    SELECT order_id, store_id, CAST(timezone('UTC', created_at) AS DATE) AS day
    FROM shop_orders WHERE store_id IS NOT NULL AND lower(trim(source)) = 'pos'
),
open_days AS (SELECT store_id, max(day) - min(day) + 1 AS days FROM pos GROUP BY store_id),
sold AS (
    SELECT store_id, product_id, sum(coalesce(quantity, 0)) AS units
    FROM (SELECT DISTINCT * FROM order_lines) JOIN pos USING (order_id) GROUP BY store_id, product_id
)
SELECT store_id, product_id, snapshot_time, stock_qty, CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       coalesce(units / days, 0) AS avg_daily_sales, coalesce(units / days, 0) * 30 AS reorder_level
FROM stock LEFT JOIN open_days USING (store_id) LEFT JOIN sold USING (store_id, product_id)
WHERE stock_qty * coalesce(days, 1) < coalesce(units, 0) * 30
