-- uses: batch_quantities
SELECT b.sku, b.warehouse_id, b.expire_epoch, p.name || '<br>' || p.name_en AS sku_name, p.storage_class,
       b.quantity, p.shelf_life, p.reminder_days, p.outbound_days, b.cutoff_epoch, b.expiry_date,
       make_timestamp(b.cutoff_epoch * 1000000)::DATE - $today AS days_to_ship
FROM batch_quantities b
JOIN product p USING (sku)
JOIN warehouse_dim w USING (warehouse_id)
WHERE w.is_active = 1 AND p.storage_class IN (1, 2, 3) AND p.category_id > 299 AND b.expire_epoch <> 0
  AND b.expire_epoch - 86400 * p.reminder_days <= $now AND $now < b.cutoff_epoch
