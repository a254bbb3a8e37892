SELECT b.sku, b.warehouse_id, b.location_no, b.expire_epoch,
       count(DISTINCT b.batch_id) AS records,
       (sum(s.quantity + s.allocated_qty) // count(DISTINCT b.batch_id))::BIGINT AS balance
FROM stock_batch b
JOIN stock_balance s USING (sku, warehouse_id, location_no)
WHERE b.location_type IN (3, 4)
GROUP BY ALL
