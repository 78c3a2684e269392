-- Each marketplace document at its latest sync on or before 2024-07-01 UTC.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY mp_order_id ORDER BY synced_at DESC) AS rn FROM market_orders
    WHERE synced_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'
) WHERE rn = 1
