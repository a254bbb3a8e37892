WITH ordered AS (
    SELECT o.promotion_id, c.sku, c.org, o.limit_quantity, l.quantity, timezone('UTC', l.ordered_at) AS placed_at,
           sum(l.quantity) OVER (PARTITION BY o.promotion_id ORDER BY l.ordered_at) AS so_far
    FROM promotion o
    JOIN product_price c USING (price_id)
    JOIN order_line l USING (sku, org)
    WHERE o.is_flash = 'Y' AND o.limit_quantity > 0 AND l.payment_mode = 'F' AND l.quantity > 0
      AND o.start_epoch <= epoch(l.ordered_at) AND epoch(l.ordered_at) < o.end_epoch
), marked AS (
    SELECT *, min(placed_at) FILTER (so_far >= limit_quantity) OVER (PARTITION BY promotion_id) AS sold_out_at
    FROM ordered
)
SELECT promotion_id, sku, org, limit_quantity, sum(quantity)::BIGINT AS units, sold_out_at,
       coalesce(sum(quantity) FILTER (placed_at > sold_out_at), 0)::BIGINT AS units_after
FROM marked
WHERE sold_out_at IS NOT NULL
GROUP BY promotion_id, sku, org, limit_quantity, sold_out_at
