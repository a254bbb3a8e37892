-- uses: recommendations
SELECT run_date, sku, warehouse_id, org, inventory_id, expire_epoch, sku_name, segment, category_num, storage_type,
       storage_class, shelf_life, reminder_days, outbound_days, expiry_date, days_to_ship, quantity, available_qty,
       booking, qty_to_clear, sold_this_week, sold_last_week, daily_rate, units_2d, units_4d, days_2d, days_4d,
       price_code, base_price, cost, avg_cost, effective_cost, gross_margin, reported_sell_through, discount,
       promo_price, shelf_price, markdown_margin, floor_price, price_class, price_priority
FROM recommendations
JOIN (SELECT sku, segment, storage_class FROM product) USING (sku)
