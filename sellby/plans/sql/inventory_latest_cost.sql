-- uses: clearance_pool
WITH newest AS (FROM cost_history QUALIFY day = max(day) OVER ())
SELECT DISTINCT i.sku, i.warehouse_id, i.available_qty, c.avg_cost
FROM inventory i
LEFT JOIN newest c USING (sku, warehouse_id)
WHERE i.sku IN (SELECT sku FROM clearance_pool)
