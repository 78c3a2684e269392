-- Orders and revenue per hour and sales channel; a marketplace document counts once, at its latest sync.
WITH documents AS (
    SELECT * FROM market_orders
    QUALIFY row_number() OVER (PARTITION BY mp_order_id ORDER BY synced_at DESC) = 1
),
sales AS (
    SELECT created_at AS ordered_at, lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) AS source_channel, total_amount AS amount
    FROM shop_orders
    UNION ALL
    SELECT order_time, 'marketplace_' || lower(regexp_replace(platform, '^\s+|\s+$', '', 'g')),
           TRY_CAST(round(amount::DECIMAL(38, 6), 2) AS DECIMAL(18, 2))
    FROM documents
)
SELECT date_trunc('hour', ordered_at) AS hour_start, source_channel, count(*) AS orders, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM sales
GROUP BY ALL
