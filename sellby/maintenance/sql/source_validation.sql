SELECT 'order_line' AS table_name, 'unknown_sku' AS rule, count(*) AS rows_checked,
       count(*) - count(p.sku) AS rows_failed
FROM order_line LEFT JOIN product p USING (sku)
UNION ALL
SELECT 'stock_batch', 'unknown_sku', count(*), count(*) - count(p.sku)
FROM stock_batch LEFT JOIN product p USING (sku)
UNION ALL
SELECT 'inventory', 'unknown_sku', count(*), count(*) - count(p.sku)
FROM inventory LEFT JOIN product p USING (sku)
UNION ALL
SELECT 'stock_batch', 'unknown_warehouse', count(*), count(*) - count(w.warehouse_id)
FROM stock_batch LEFT JOIN warehouse_dim w USING (warehouse_id)
UNION ALL
SELECT 'inventory', 'unknown_warehouse', count(*), count(*) - count(w.warehouse_id)
FROM inventory LEFT JOIN warehouse_dim w USING (warehouse_id)
UNION ALL
SELECT 'inbound_item', 'unknown_warehouse', count(*), count(*) - count(w.warehouse_id)
FROM inbound_item LEFT JOIN warehouse_dim w USING (warehouse_id)
UNION ALL
SELECT 'promotion', 'unknown_price', count(*), count(*) - count(c.price_id)
FROM promotion LEFT JOIN product_price c USING (price_id)
UNION ALL
SELECT 'order_line', 'repeated_key', count(*), count(*) - count(DISTINCT line_id) FROM order_line
UNION ALL
SELECT 'listing_history', 'repeated_key', count(*), count(*) - count(DISTINCT (sku, org, day)) FROM listing_history
UNION ALL
SELECT 'cost_history', 'repeated_key', count(*), count(*) - count(DISTINCT (sku, warehouse_id, day)) FROM cost_history
UNION ALL
SELECT 'forecast', 'repeated_key', count(*), count(*) - count(DISTINCT (sku, warehouse_id, week_start)) FROM forecast
UNION ALL
SELECT 'stock_batch', 'no_expiry', count(*), count(*) FILTER (coalesce(expire_epoch, 0) = 0) FROM stock_batch
UNION ALL
SELECT 'stock_balance', 'null_amount', count(*), count(*) - count(quantity + allocated_qty) FROM stock_balance
UNION ALL
SELECT 'product_price', 'unpriceable', count(*), count(*) FILTER (cost IS NULL OR coalesce(base_price, price, 0) <= 0)
FROM product_price
UNION ALL
SELECT 'product', 'bad_limits', count(*),
       count(*) FILTER (coalesce(outbound_days >= reminder_days OR reminder_days > shelf_life, true))
FROM product
