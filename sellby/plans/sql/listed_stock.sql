-- uses: expiry_batches sku_master
SELECT b.sku, b.warehouse_id, b.expire_epoch, m.warehouse_id AS inventory_warehouse_id, w.org,
       w.warehouse_id || ' - ' || w.title AS physical_warehouse, b.quantity, m.available_qty
FROM expiry_batches b
LEFT JOIN warehouse_dim w ON w.warehouse_id = b.warehouse_id AND w.status = 'A'
LEFT JOIN sku_master m ON m.sku = b.sku AND m.org IS NOT DISTINCT FROM w.org
