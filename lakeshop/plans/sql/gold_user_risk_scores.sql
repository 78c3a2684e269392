-- Each user's highest order score and scored orders per UTC day.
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
o AS (SELECT * FROM shop_orders WHERE user_id IS NOT NULL),
first_order AS (SELECT user_id, min(created_at) AS first_at FROM o GROUP BY user_id),
mins AS (
    SELECT f.user_id, CASE WHEN epoch_us(f.first_at) >= epoch_us(u.created_at)
                           THEN greatest((epoch_us(f.first_at) - epoch_us(u.created_at)) / 60000000.0, 1.0) END::DOUBLE AS minutes
    FROM first_order f LEFT JOIN shop_users u ON u.user_id = f.user_id
),
addr AS (
    SELECT order_id, nullif(lower(regexp_replace(regexp_replace(shipping_address, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g')), '') AS a,
           user_id, created_at
    FROM o
),
features AS (
    SELECT o.order_id, o.user_id, o.created_at AS order_timestamp, o.total_amount,
           (SELECT count(*) FROM o p WHERE p.user_id = o.user_id AND p.created_at > o.created_at - INTERVAL 24 HOUR AND p.created_at <= o.created_at) AS order_frequency_24h,
           avg(o.total_amount::DOUBLE) OVER (PARTITION BY o.user_id) AS avg_order_value,
           m.minutes AS minutes_to_first_purchase,
           coalesce(a.a IS NOT NULL AND row_number() OVER (PARTITION BY o.user_id, a.a ORDER BY o.created_at, o.order_id) = 1, false) AS is_new_shipping_address,
           (SELECT count(DISTINCT e.event_id) FROM firsts e WHERE e.user_id = o.user_id AND e.event_ts >= o.created_at - INTERVAL 10 MINUTE AND e.event_ts < o.created_at) AS event_velocity_10m,
           (SELECT count(DISTINCT json_extract_string(e.obj, '$.metadata.ip')) FROM firsts e WHERE e.user_id = o.user_id AND e.event_ts > o.created_at - INTERVAL 7 DAY AND e.event_ts <= o.created_at) AS distinct_ips_7d
    FROM o JOIN addr a ON a.order_id = o.order_id LEFT JOIN mins m ON m.user_id = o.user_id
),
scores AS (
    SELECT order_id, user_id, order_timestamp,
           1.0 * order_frequency_24h
           + coalesce(CASE WHEN avg_order_value <> 0 THEN total_amount::DOUBLE / avg_order_value END, 0.0)
           + coalesce(CASE WHEN minutes_to_first_purchase <> 0 THEN 1.0 / minutes_to_first_purchase END, 0.0)
           + CASE WHEN is_new_shipping_address THEN 1.0 ELSE 0.0 END AS risk_score
    FROM features
)
SELECT user_id, timezone('UTC', order_timestamp)::DATE AS score_date, max(risk_score) AS risk_score, count(*) AS orders FROM scores GROUP BY 1, 2
