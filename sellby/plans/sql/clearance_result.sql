-- uses: recommendations
SELECT run_date, sku, warehouse_id, org, expire_epoch, sku_name, expiry_date, days_to_ship, storage_type,
       category_num, quantity, booking, qty_to_clear, base_price, effective_cost, gross_margin,
       reported_sell_through, discount, promo_price, shelf_price, markdown_margin, floor_price, price_class,
       price_priority
FROM recommendations
