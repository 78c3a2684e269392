-- Metadata keys of each valid event (first delivery) as columns.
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
)
SELECT event_id,
       json_extract_string(obj, '$.metadata.product_id') AS product_id,
       CASE WHEN regexp_full_match(json_extract_string(obj, '$.metadata.quantity'), '-?\d+')
            THEN TRY_CAST(json_extract_string(obj, '$.metadata.quantity') AS INTEGER) END AS quantity,
       json_extract_string(obj, '$.metadata.ip') AS ip,
       json_extract_string(obj, '$.metadata.query') AS query,
       json_extract_string(obj, '$.metadata.utm.campaign') AS utm_campaign
FROM firsts
