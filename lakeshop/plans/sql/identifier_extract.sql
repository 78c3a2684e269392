-- Every cleaned identifier of every account and marketplace buyer, with its trust rank.
WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY mp_order_id ORDER BY synced_at DESC) AS rn FROM market_orders) WHERE rn = 1
),
u AS (
    SELECT user_id::VARCHAR AS record_id, last_updated_at AS seen_at,
           nullif(upper(regexp_replace(loyalty_id, '^\s+|\s+$', '', 'g')), '') AS loyalty,
           nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS em,
           regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits,
           nullif(lower(regexp_replace(regexp_replace(name, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g')), '') AS n,
           nullif(lower(regexp_replace(regexp_replace(address, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g')), '') AS a
    FROM shop_users
),
m AS (
    SELECT mp_order_id AS record_id, synced_at AS seen_at,
           nullif(lower(regexp_replace(user_email, '^\s+|\s+$', '', 'g')), '') AS em,
           nullif(lower(regexp_replace(regexp_replace(buyer_name, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g')), '') AS n,
           nullif(lower(regexp_replace(regexp_replace(shipping_address, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g')), '') AS a
    FROM docs
),
rows AS (
    SELECT 'users' AS source, record_id, 'loyalty_id' AS identifier_type, loyalty AS identifier_value, 1 AS trust_rank, seen_at FROM u
    UNION ALL SELECT 'users', record_id, 'email', em, 2, seen_at FROM u
    UNION ALL SELECT 'users', record_id, 'phone',
                     CASE WHEN digits <> '' THEN '+' || CASE WHEN starts_with(digits, '0') THEN '62' || substr(digits, 2) ELSE digits END END, 3, seen_at FROM u
    UNION ALL SELECT 'users', record_id, 'name_address', CASE WHEN n IS NOT NULL AND a IS NOT NULL THEN n || '|' || a END, 5, seen_at FROM u
    UNION ALL SELECT 'market', record_id, 'email', em, 4, seen_at FROM m
    UNION ALL SELECT 'market', record_id, 'name_address', CASE WHEN n IS NOT NULL AND a IS NOT NULL THEN n || '|' || a END, 5, seen_at FROM m
)
SELECT source, record_id, identifier_type, identifier_value, trust_rank::INTEGER AS trust_rank, seen_at FROM rows WHERE identifier_value IS NOT NULL
