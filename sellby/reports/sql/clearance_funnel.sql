-- uses: clearance_pool clearance_result scored_candidates price_forecast
WITH judged AS (
    SELECT b.*, CASE
        WHEN EXISTS (FROM clearance_result r WHERE r.sku = b.sku AND r.warehouse_id = b.warehouse_id
                     AND r.expire_epoch = b.expire_epoch) THEN 'marked_down'
        WHEN EXISTS (FROM scored_candidates r WHERE r.sku = b.sku AND r.warehouse_id = b.warehouse_id
                     AND r.expire_epoch = b.expire_epoch AND r.raw_discount > 0) THEN 'excluded'
        WHEN EXISTS (FROM scored_candidates r WHERE r.sku = b.sku AND r.warehouse_id = b.warehouse_id
                     AND r.expire_epoch = b.expire_epoch) THEN 'no_discount'
        WHEN w.map_org IS NULL OR w.inventory_id IS NULL THEN 'unmapped'
        WHEN NOT EXISTS (FROM price_forecast f WHERE f.sku = b.sku AND f.org = w.map_org
                         AND f.base_price > 0) THEN 'no_price'
        WHEN NOT EXISTS (FROM inventory i WHERE i.sku = b.sku AND i.warehouse_id = w.inventory_id
                         AND i.available_qty > 0) THEN 'not_sellable'
        ELSE 'nothing_to_clear' END AS outcome
    FROM clearance_pool b
    JOIN warehouse_dim w ON w.warehouse_id = b.warehouse_id
)
SELECT warehouse_id, outcome, count(*) AS batches, count(DISTINCT sku) AS skus,
       coalesce(sum(quantity), 0)::BIGINT AS units
FROM judged
GROUP BY ALL
