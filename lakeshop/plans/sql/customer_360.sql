-- One row per account across channels: profile, orders, spend, channels and clickstream activity.
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS obj FROM event_feed
),
fields AS (
    SELECT *, json_extract_string(obj, '$.event_id') AS event_id,
           json_extract_string(obj, '$.timestamp') AS ts_text,
           json_extract_string(obj, '$.user_id') AS user_text
    FROM parsed
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(ts_text, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z?')
                THEN timezone('UTC', TRY_CAST(replace(ts_text, 'Z', '') AS TIMESTAMP)) END AS event_ts,
           CASE WHEN regexp_full_match(user_text, '-?\d+') THEN TRY_CAST(user_text AS BIGINT) END AS user_id
    FROM fields
),
valid AS (
    SELECT * FROM typed WHERE obj IS NOT NULL AND event_id <> '' AND event_ts IS NOT NULL
),
firsts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS rn FROM valid
    ) WHERE rn = 1
),
acc AS (
    SELECT user_id,
           nullif(regexp_replace(regexp_replace(name, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'), '') AS name,
           nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email
    FROM shop_users
),
ord AS (
    SELECT user_id, count(*) AS orders, sum(total_amount) AS spend, min(created_at) AS first_order_at, max(created_at) AS last_order_at,
           list(DISTINCT lower(regexp_replace(source, '^\s+|\s+$', '', 'g'))) AS ch
    FROM shop_orders WHERE user_id IS NOT NULL GROUP BY user_id
),
docs AS (
    SELECT nullif(lower(regexp_replace(user_email, '^\s+|\s+$', '', 'g')), '') AS email, count(DISTINCT mp_order_id) AS n,
           list(DISTINCT 'marketplace_' || lower(regexp_replace(platform, '^\s+|\s+$', '', 'g'))) AS ch
    FROM market_orders GROUP BY 1
),
ev AS (SELECT user_id, count(*) AS events, max(event_ts) AS last_event_at FROM firsts WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT a.user_id, a.name, a.email,
       coalesce(o.orders, 0) AS orders,
       coalesce(o.spend, 0)::DECIMAL(28, 2) AS total_spend,
       o.first_order_at, o.last_order_at,
       coalesce(d.n, 0) AS marketplace_orders,
       list_sort(list_distinct(list_concat(coalesce(o.ch, []), coalesce(d.ch, [])))) AS channels,
       coalesce(e.events, 0) AS events,
       e.last_event_at
FROM acc a
LEFT JOIN ord o ON o.user_id = a.user_id
LEFT JOIN docs d ON d.email = a.email AND a.email IS NOT NULL
LEFT JOIN ev e ON e.user_id = a.user_id
