-- Each marketplace document at its latest sync.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mp_order_id ORDER BY synced_at DESC) AS rn FROM market_orders
) WHERE rn = 1
