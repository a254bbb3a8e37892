SELECT sku, org, order_day, sum(quantity)::BIGINT AS booking
FROM order_line
WHERE payment_mode = 'F' AND storage_type = 'R' AND department = '13' AND order_day >= $today - 1
GROUP BY ALL
