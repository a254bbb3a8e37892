SELECT c.sku, c.org, o.start_epoch, o.discount_pct AS previous_discount
FROM promotion o
JOIN product_price c USING (price_id)
WHERE o.start_epoch > epoch($today - 1)
QUALIFY row_number() OVER (PARTITION BY c.sku, c.org
                           ORDER BY o.start_epoch DESC, o.discount_pct DESC NULLS LAST) = 1
