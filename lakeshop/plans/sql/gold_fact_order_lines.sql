-- Line-grain fact: distinct lines of existing orders with product, store and date keys.
WITH lines AS (SELECT DISTINCT * FROM order_lines),
products AS (SELECT DISTINCT product_id FROM shop_products)
SELECT l.item_id, l.order_id,
       CASE WHEN p.product_id IS NOT NULL THEN ('0x' || substr(sha256(l.product_id), 1, 15))::BIGINT ELSE -1 END AS product_key,
       CASE WHEN s.store_id IS NOT NULL THEN ('0x' || substr(sha256(o.store_id), 1, 15))::BIGINT ELSE -1 END AS store_key,
       strftime(timezone('UTC', o.created_at), '%Y%m%d')::INTEGER AS order_date_key,
       o.created_at AS order_timestamp,
       l.quantity,
       l.price AS unit_price,
       (l.quantity * l.price)::DECIMAL(28, 2) AS line_amount,
       lower(regexp_replace(o.source, '^\s+|\s+$', '', 'g')) AS source_channel
FROM lines l
JOIN shop_orders o ON o.order_id = l.order_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN shop_stores s ON s.store_id = o.store_id
