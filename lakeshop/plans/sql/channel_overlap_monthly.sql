-- Per month: customers (cleaned e-mail) and those buying on two or more channels.
WITH latest_docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY mp_order_id ORDER BY synced_at DESC) AS rn FROM market_orders
    ) WHERE rn = 1
),
unified AS (
    SELECT lower(regexp_replace(o.source, '^\s+|\s+$', '', 'g')) AS source_channel, o.created_at AS ts,
           nullif(lower(regexp_replace(u.email, '^\s+|\s+$', '', 'g')), '') AS email
    FROM shop_orders o LEFT JOIN shop_users u ON u.user_id = o.user_id
    UNION ALL
    SELECT 'marketplace_' || lower(regexp_replace(platform, '^\s+|\s+$', '', 'g')), order_time,
           nullif(lower(regexp_replace(user_email, '^\s+|\s+$', '', 'g')), '')
    FROM latest_docs
),
per_customer AS (
    SELECT strftime(timezone('UTC', ts), '%Y-%m') AS month, email, count(DISTINCT source_channel) AS channels
    FROM unified WHERE email IS NOT NULL GROUP BY 1, 2
)
SELECT month, count(*) AS customers, count(*) FILTER (WHERE channels >= 2) AS multichannel_customers,
       round(count(*) FILTER (WHERE channels >= 2) / count(*), 6) AS multichannel_share
FROM per_customer GROUP BY month
