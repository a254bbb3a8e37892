-- uses: clearance_pool price_forecast inventory_latest_cost delivery_bookings
SELECT b.sku, b.warehouse_id, w.map_org AS org, b.expire_epoch, b.sku_name, b.expiry_date, b.days_to_ship,
       b.shelf_life, b.reminder_days, b.outbound_days, f.storage_type, f.category_num, f.price_code,
       f.daily_rate, i.available_qty, b.quantity, coalesce(k.booking, 0) AS booking,
       b.quantity - coalesce(k.booking, 0) AS qty_to_clear, f.base_price,
       CASE WHEN i.avg_cost > f.cost THEN i.avg_cost ELSE f.cost END AS effective_cost,
       round_even((1 - effective_cost / f.base_price) * 100, 0) / 100 * 100 AS gross_margin,
       w.inventory_id, f.cost, i.avg_cost, f.sold_this_week, f.sold_last_week
FROM clearance_pool b
JOIN warehouse_dim w ON w.warehouse_id = b.warehouse_id
JOIN price_forecast f ON f.sku = b.sku AND f.org = w.map_org
JOIN inventory_latest_cost i ON i.sku = b.sku AND i.warehouse_id = w.inventory_id
LEFT JOIN delivery_bookings k ON k.sku = b.sku AND k.org = w.map_org
WHERE i.available_qty > 0 AND f.base_price > 0 AND qty_to_clear > 0
