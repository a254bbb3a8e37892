-- uses: expiry_alert_list
SELECT $today AS run_date, *, sku AS product_id, discount AS discount_percentage, 1::DOUBLE AS special_price,
       5::BIGINT AS max_order_quantity, $today || ' 00:01:00' AS start_time,
       ($today + 2) || ' 23:59:00' AS end_time, 'Y' AS is_lighting_deal, 'N' AS price_priority,
       'Expiring Control' AS reason, amount_to_clear AS limit_quantity
FROM expiry_alert_list
