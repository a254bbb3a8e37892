SELECT b.sku, b.warehouse_id, b.expire_epoch,
       sum(s.quantity + s.allocated_qty)::BIGINT AS quantity,
       b.expire_epoch - 86400 * p.outbound_days AS cutoff_epoch,
       timezone(w.time_zone, to_timestamp(nullif(b.expire_epoch, 0)))::DATE AS expiry_date
FROM stock_batch b
JOIN stock_balance s USING (sku, warehouse_id, location_no)
JOIN product p USING (sku)
JOIN warehouse_dim w USING (warehouse_id)
WHERE b.location_type IN (3, 4) AND p.check_shelf_life = 1
GROUP BY b.sku, b.warehouse_id, b.expire_epoch, p.outbound_days, w.time_zone
