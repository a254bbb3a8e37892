-- uses: previous_run_recommendations recommendations
SELECT run_date, sku, warehouse_id, org, expire_epoch, sku_name, days_to_ship, available_qty, daily_rate,
       units_2d, units_4d, days_2d, days_4d, qty_to_clear, gross_margin, reported_sell_through, discount,
       promo_price, shelf_price, markdown_margin, price_class
FROM (FROM previous_run_recommendations UNION ALL FROM recommendations)
