-- Pairs whose latest count differs between 2024-06-30 and 2024-07-31 (UTC days).
WITH s AS (
    SELECT store_id, product_id, timezone('UTC', snapshot_time)::DATE AS d, stock_qty,
           row_number() OVER (PARTITION BY store_id, product_id, timezone('UTC', snapshot_time)::DATE ORDER BY snapshot_time DESC) AS rn
    FROM stock_snapshots WHERE stock_qty IS NOT NULL
),
o AS (SELECT store_id, product_id, stock_qty FROM s WHERE rn = 1 AND d = DATE '2024-06-30'),
n AS (SELECT store_id, product_id, stock_qty FROM s WHERE rn = 1 AND d = DATE '2024-07-31')
SELECT coalesce(o.store_id, n.store_id) AS store_id, coalesce(o.product_id, n.product_id) AS product_id,
       CASE WHEN o.stock_qty IS NULL THEN 'insert' WHEN n.stock_qty IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       o.stock_qty AS old_qty, n.stock_qty AS new_qty
FROM o FULL OUTER JOIN n ON o.store_id = n.store_id AND o.product_id = n.product_id
WHERE o.stock_qty IS DISTINCT FROM n.stock_qty
