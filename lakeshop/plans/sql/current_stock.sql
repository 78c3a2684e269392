-- Latest non-NULL count per store and product.
SELECT store_id, product_id, snapshot_time, stock_qty FROM (
    SELECT *, row_number() OVER (PARTITION BY store_id, product_id ORDER BY snapshot_time DESC) AS rn
    FROM stock_snapshots WHERE stock_qty IS NOT NULL
) WHERE rn = 1
