-- uses: batch_quantities latest_receipt
SELECT b.sku, b.warehouse_id, b.expire_epoch, b.quantity, b.expiry_date,
       (b.cutoff_epoch - $now) // 86400 AS days_left,
       timezone(w.time_zone, to_timestamp(b.cutoff_epoch - 86400))::DATE AS last_ship_date,
       r.received_date, p.shelf_life, p.receiving_days, p.outbound_days
FROM batch_quantities b
JOIN latest_receipt r USING (sku, warehouse_id)
JOIN product p USING (sku)
JOIN warehouse_dim w USING (warehouse_id)
WHERE p.storage_class = 2 AND p.category_id BETWEEN 1300 AND 1399
  AND b.expire_epoch > $now AND b.cutoff_epoch > $now AND r.received_date < $today - 4
