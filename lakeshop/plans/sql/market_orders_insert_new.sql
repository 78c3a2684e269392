-- Each marketplace document at its earliest sync.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mp_order_id ORDER BY synced_at) AS rn FROM market_orders
) WHERE rn = 1
