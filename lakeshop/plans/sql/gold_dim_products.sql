-- Product dimension: each product's latest catalogue row with a hashed key, plus the unknown member.
WITH latest AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn FROM shop_products) WHERE rn = 1
),
c AS (SELECT *, regexp_replace(category, '^\s+|\s+$', '', 'g') AS cat FROM latest)
SELECT ('0x' || substr(sha256(product_id), 1, 15))::BIGINT AS product_key,
       product_id,
       nullif(regexp_replace(regexp_replace(product_name, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g'), '') AS product_name,
       nullif(upper(substr(cat, 1, 1)) || lower(substr(cat, 2)), '') AS category
FROM c
UNION ALL
SELECT -1, 'unknown', 'Unknown', NULL
