-- Whether each order is its user's first to a normalised shipping address.
WITH o AS (
    SELECT order_id, user_id, created_at,
           nullif(lower(regexp_replace(regexp_replace(shipping_address, '\s+', ' ', 'g'), '^\s+|\s+$', '', 'g')), '') AS addr
    FROM shop_orders WHERE user_id IS NOT NULL
)
SELECT order_id, user_id,
       coalesce(addr IS NOT NULL AND row_number() OVER (PARTITION BY user_id, addr ORDER BY created_at, order_id) = 1, false) AS is_new_shipping_address
FROM o
