-- Relational orders whose source is exactly 'web' (case-sensitive, untrimmed).
SELECT * FROM shop_orders WHERE source = 'web'
