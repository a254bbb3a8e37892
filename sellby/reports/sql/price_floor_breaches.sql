-- uses: clearance_result
SELECT sku, warehouse_id, expire_epoch, org, qty_to_clear, base_price, floor_price, discount, promo_price,
       (SELECT coalesce(max(step), 0) FROM range(0, 80, 5) AS steps (step)
        WHERE round_even(base_price * (100 - step) / 100 * 100, 0) / 100 >= floor_price) AS allowed_discount
FROM clearance_result
WHERE price_class = 'change'
QUALIFY row_number() OVER (PARTITION BY sku, warehouse_id, expire_epoch ORDER BY discount DESC) = 1
