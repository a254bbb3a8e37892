-- uses: sales_with_availability expiry_batches sku_master
SELECT s.*, count(*) AS snapshots
FROM sales_with_availability s
WHERE s.available IS DISTINCT FROM 0
  AND EXISTS (FROM expiry_batches b JOIN warehouse_dim w USING (warehouse_id)
              WHERE b.sku = s.sku AND w.org = s.org AND w.status = 'A')
  AND EXISTS (FROM sku_master m WHERE m.sku = s.sku AND m.org = s.org AND m.available_qty > 0)
GROUP BY ALL
