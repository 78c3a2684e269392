-- Web and POS line revenue, units and orders by month, category and store, with subtotals.
WITH lines AS (SELECT DISTINCT * FROM order_lines WHERE quantity IS NOT NULL AND price IS NOT NULL),
cats AS (
    SELECT product_id, nullif(upper(substr(c, 1, 1)) || lower(substr(c, 2)), '') AS category FROM (
        SELECT product_id, regexp_replace(category, '^\s+|\s+$', '', 'g') AS c,
               row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC) AS rn
        FROM shop_products
    ) WHERE rn = 1
),
j AS (
    SELECT strftime(timezone('UTC', o.created_at), '%Y-%m') AS month,
           coalesce(c.category, 'Unknown') AS category,
           coalesce(o.store_id, 'online') AS store_id,
           l.order_id, l.quantity, l.quantity * l.price AS amount
    FROM lines l
    JOIN shop_orders o ON o.order_id = l.order_id
    LEFT JOIN cats c ON c.product_id = l.product_id
    WHERE lower(regexp_replace(o.source, '^\s+|\s+$', '', 'g')) IN ('web', 'pos')
)
SELECT (grouping(month) + grouping(category) + grouping(store_id))::INTEGER AS level,
       month, category, store_id,
       sum(amount)::DECIMAL(28, 2) AS revenue,
       sum(quantity)::BIGINT AS units,
       count(DISTINCT order_id) AS orders
FROM j GROUP BY ROLLUP (month, category, store_id)
