-- uses: clearance_result waste_projection
WITH weighed AS (
    SELECT sku, warehouse_id, expire_epoch, r.org, discount, qty_to_clear,
           least(qty_to_clear, coalesce(waste_units, qty_to_clear)) AS units_at_risk,
           qty_to_clear * round_even((base_price - promo_price) * 100, 0)::BIGINT AS markdown_cents,
           units_at_risk * round_even(promo_price * 100, 0)::BIGINT AS recoverable_cents
    FROM clearance_result r
    LEFT JOIN waste_projection USING (sku, warehouse_id, expire_epoch)
    QUALIFY row_number() OVER (PARTITION BY sku, warehouse_id, expire_epoch ORDER BY discount DESC) = 1
)
SELECT *, row_number() OVER best_first AS priority, (sum(markdown_cents) OVER best_first)::BIGINT AS cumulative_cents,
       units_at_risk > 0 AND cumulative_cents * 2 <= sum(markdown_cents) OVER (PARTITION BY org) AS funded
FROM (SELECT *, recoverable_cents / markdown_cents AS payback FROM weighed WHERE markdown_cents > 0)
WINDOW best_first AS (PARTITION BY org ORDER BY payback DESC, sku, warehouse_id, expire_epoch)
