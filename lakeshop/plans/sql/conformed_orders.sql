-- Every relational order and stored document in the shared order schema.
SELECT order_id::VARCHAR AS order_id,
       lower(regexp_replace(source, '^\s+|\s+$', '', 'g')) AS source_channel,
       created_at AS order_timestamp,
       total_amount,
       store_id,
       NULL::VARCHAR AS customer_email,
       NULL::TIMESTAMPTZ AS synced_at
FROM shop_orders
UNION ALL
SELECT mp_order_id,
       'marketplace_' || lower(regexp_replace(platform, '^\s+|\s+$', '', 'g')),
       order_time,
       TRY_CAST(round(amount::DECIMAL(38, 6), 2) AS DECIMAL(18, 2)),
       NULL,
       nullif(lower(regexp_replace(user_email, '^\s+|\s+$', '', 'g')), ''),
       synced_at
FROM market_orders
