-- Change in stock between consecutive distinct counts.
WITH d AS (SELECT DISTINCT store_id, product_id, snapshot_time, stock_qty FROM stock_snapshots)
SELECT store_id, product_id, snapshot_time, stock_qty,
       lag(stock_qty) OVER w AS previous_qty,
       (stock_qty - lag(stock_qty) OVER w)::INTEGER AS movement
FROM d WINDOW w AS (PARTITION BY store_id, product_id ORDER BY snapshot_time)
