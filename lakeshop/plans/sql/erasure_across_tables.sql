-- Records with personal values of customers who asked for erasure, and the filled columns among these values.
WITH asked AS (
    SELECT user_id, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email
    FROM erasure_requests
    WHERE lower(regexp_replace(request_type, '^\s+|\s+$', '', 'g')) = 'erase'
),
held AS (
    SELECT user_id, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS email FROM shop_users
    UNION
    SELECT user_id, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') FROM user_changes
),
accounts AS (
    SELECT user_id FROM asked WHERE user_id IS NOT NULL
    UNION
    SELECT user_id FROM held WHERE email IN (SELECT email FROM asked WHERE user_id IS NULL AND email IS NOT NULL)
),
emails AS (
    SELECT email FROM held WHERE user_id IN (SELECT user_id FROM accounts) AND email IS NOT NULL
    UNION
    SELECT email FROM asked WHERE user_id IS NULL AND email IS NOT NULL
),
documents AS (
    SELECT mp_order_id FROM market_orders
    WHERE lower(regexp_replace(user_email, '^\s+|\s+$', '', 'g')) IN (SELECT email FROM emails)
),
personal AS (
    SELECT 'shop_users' AS source_table, user_id::VARCHAR AS record_key, unnest([
        CASE WHEN email IS NOT NULL THEN 'email' END, CASE WHEN phone_number IS NOT NULL THEN 'phone_number' END,
        CASE WHEN name IS NOT NULL THEN 'name' END, CASE WHEN loyalty_id IS NOT NULL THEN 'loyalty_id' END,
        CASE WHEN address IS NOT NULL THEN 'address' END]) AS filled
    FROM shop_users WHERE user_id IN (SELECT user_id FROM accounts)
    UNION ALL
    SELECT 'user_changes', change_id::VARCHAR, unnest([
        CASE WHEN email IS NOT NULL THEN 'email' END, CASE WHEN phone_number IS NOT NULL THEN 'phone_number' END,
        CASE WHEN name IS NOT NULL THEN 'name' END, CASE WHEN loyalty_id IS NOT NULL THEN 'loyalty_id' END,
        CASE WHEN address IS NOT NULL THEN 'address' END])
    FROM user_changes WHERE user_id IN (SELECT user_id FROM accounts)
    UNION ALL
    SELECT 'shop_orders', order_id::VARCHAR, CASE WHEN shipping_address IS NOT NULL THEN 'shipping_address' END
    FROM shop_orders WHERE user_id IN (SELECT user_id FROM accounts)
    UNION ALL
    SELECT 'market_orders', mp_order_id, unnest([
        CASE WHEN user_email IS NOT NULL THEN 'user_email' END, CASE WHEN buyer_name IS NOT NULL THEN 'buyer_name' END,
        CASE WHEN shipping_address IS NOT NULL THEN 'shipping_address' END])
    FROM market_orders WHERE mp_order_id IN (SELECT mp_order_id FROM documents)
)
SELECT source_table, record_key, list(DISTINCT filled ORDER BY filled) AS redacted_columns
FROM personal WHERE filled IS NOT NULL
GROUP BY source_table, record_key
