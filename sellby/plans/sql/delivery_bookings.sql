SELECT sku, org, sum(quantity)::BIGINT AS booking
FROM order_line
WHERE payment_mode = 'F' AND delivery_day >= $today - 1
GROUP BY ALL
