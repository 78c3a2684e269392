-- Monthly revenue, orders and distinct customer e-mails per sales channel.
WITH latest_docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY mp_order_id ORDER BY synced_at DESC) AS rn
        FROM market_orders
    ) WHERE rn = 1
),
unified AS (
    SELECT
        lower(regexp_replace(o.source, '^\s+|\s+$', '', 'g')) AS source_channel,
        o.created_at AS order_timestamp,
        o.total_amount AS total_amount,
        nullif(lower(regexp_replace(u.email, '^\s+|\s+$', '', 'g')), '') AS customer_email
    FROM shop_orders o
    LEFT JOIN shop_users u ON u.user_id = o.user_id
    UNION ALL
    SELECT
        'marketplace_' || lower(regexp_replace(platform, '^\s+|\s+$', '', 'g')),
        order_time,
        round(amount::DECIMAL(38, 6), 2)::DECIMAL(18, 2),
        nullif(lower(regexp_replace(user_email, '^\s+|\s+$', '', 'g')), '')
    FROM latest_docs
)
SELECT
    strftime(timezone('UTC', order_timestamp), '%Y-%m') AS month,
    source_channel,
    coalesce(sum(total_amount), 0)::DECIMAL(28, 2) AS revenue,
    count(*) AS orders,
    count(DISTINCT customer_email) AS customers
FROM unified
GROUP BY 1, 2
