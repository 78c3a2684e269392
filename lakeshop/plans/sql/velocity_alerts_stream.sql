-- Users with at least 30 kept events in a 10-minute window starting every 5 minutes.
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
kept AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS rn
        FROM valid WHERE epoch_us(kafka_timestamp) - epoch_us(event_ts) <= 3600000000
    ) WHERE rn = 1 AND user_id IS NOT NULL
),
windows AS (
    SELECT user_id, to_timestamp(((epoch_us(event_ts) // 300000000) * 300 - 300 * k)::DOUBLE) AS window_start
    FROM kept, (VALUES (0), (1)) AS t(k)
)
SELECT user_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS events
FROM windows GROUP BY user_id, window_start HAVING count(*) >= 30
