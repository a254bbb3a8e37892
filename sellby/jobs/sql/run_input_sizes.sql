SELECT 'product' AS table_name, count(*) AS row_count FROM product
UNION ALL SELECT 'warehouse_dim', count(*) FROM warehouse_dim
UNION ALL SELECT 'product_price', count(*) FROM product_price
UNION ALL SELECT 'inventory', count(*) FROM inventory
UNION ALL SELECT 'stock_batch', count(*) FROM stock_batch
UNION ALL SELECT 'stock_balance', count(*) FROM stock_balance
UNION ALL SELECT 'promotion', count(*) FROM promotion WHERE start_epoch > epoch($today - 1)
UNION ALL SELECT 'forecast', count(*) FROM forecast
          WHERE isodow(week_start) = 2 AND week_start BETWEEN $today - 6 AND $today
UNION ALL SELECT 'cost_history', count(*) FROM cost_history WHERE day = (SELECT max(day) FROM cost_history)
UNION ALL SELECT 'listing_history', count(*) FROM listing_history WHERE epoch(created_at) >= epoch($today - 5)
UNION ALL SELECT 'inbound_item', count(*) FROM (SELECT DISTINCT sku, warehouse_id FROM inbound_item)
UNION ALL SELECT 'order_line', count(*) FROM order_line
          WHERE payment_mode = 'F' AND (order_day >= $today - 4 OR delivery_day >= $today - 1)
