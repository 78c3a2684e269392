-- Unexplained stock loss per store, product and counting interval.
WITH counts AS (
    SELECT DISTINCT store_id, product_id, snapshot_time, stock_qty FROM stock_snapshots WHERE stock_qty IS NOT NULL AND stock_qty >= 0
),
intervals AS (
    SELECT * FROM (
        SELECT store_id, product_id,
               lag(snapshot_time) OVER w AS period_start, snapshot_time AS period_end,
               lag(stock_qty) OVER w AS opening_qty, stock_qty AS closing_qty
        FROM counts WINDOW w AS (PARTITION BY store_id, product_id ORDER BY snapshot_time)
    ) WHERE period_start IS NOT NULL
),
receipts AS (SELECT DISTINCT * FROM stock_receipts),
sales AS (
    SELECT o.store_id, l.product_id, o.created_at AS sold_at, coalesce(l.quantity, 0) AS quantity
    FROM (SELECT DISTINCT * FROM order_lines) l JOIN shop_orders o ON o.order_id = l.order_id
    WHERE lower(regexp_replace(o.source, '^\s+|\s+$', '', 'g')) = 'pos'
),
shrinkage AS (
    SELECT i.*,
           (SELECT coalesce(sum(coalesce(r.quantity, 0)), 0) FROM receipts r
             WHERE r.store_id = i.store_id AND r.product_id = i.product_id AND r.received_at > i.period_start AND r.received_at <= i.period_end)::BIGINT AS receipts,
           (SELECT coalesce(sum(s.quantity), 0) FROM sales s
             WHERE s.store_id = i.store_id AND s.product_id = i.product_id AND s.sold_at > i.period_start AND s.sold_at <= i.period_end)::BIGINT AS units_sold
    FROM intervals i
)
SELECT store_id, product_id, period_start, period_end, opening_qty, receipts, units_sold, closing_qty,
       (opening_qty + receipts - units_sold - closing_qty)::BIGINT AS unexplained_loss
FROM shrinkage
