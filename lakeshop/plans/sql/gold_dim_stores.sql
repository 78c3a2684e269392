-- Store dimension with a hashed key, plus the unknown member.
WITH c AS (SELECT *, regexp_replace(city, '^\s+|\s+$', '', 'g') AS c FROM shop_stores)
SELECT ('0x' || substr(sha256(store_id), 1, 15))::BIGINT AS store_key,
       store_id,
       regexp_replace(store_name, '^\s+|\s+$', '', 'g') AS store_name,
       nullif(upper(substr(c, 1, 1)) || lower(substr(c, 2)), '') AS city
FROM c
UNION ALL
SELECT -1, 'unknown', 'Unknown', NULL
