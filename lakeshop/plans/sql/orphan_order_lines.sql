-- Distinct order lines whose order does not exist.
SELECT DISTINCT l.* FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
