WITH per_order AS (
    SELECT o.promotion_id, c.sku, c.org, o.limit_quantity, o.max_order_quantity, l.order_id,
           coalesce(sum(l.quantity), 0) AS quantity
    FROM promotion o
    JOIN product_price c USING (price_id)
    LEFT JOIN order_line l ON l.sku = c.sku AND l.org = c.org AND l.payment_mode = 'F'
                          AND o.start_epoch <= epoch(l.ordered_at) AND epoch(l.ordered_at) < o.end_epoch
    GROUP BY ALL
)
SELECT promotion_id, sku, org, count(order_id) AS orders, sum(quantity)::BIGINT AS units,
       count(order_id) FILTER (quantity > max_order_quantity) AS large_orders,
       CASE WHEN limit_quantity IS NOT NULL THEN greatest(units - limit_quantity, 0) END AS units_over_limit
FROM per_order
GROUP BY promotion_id, sku, org, limit_quantity
