SELECT sku, org, delivery_day, count(*) AS open_lines, coalesce(sum(quantity), 0)::BIGINT AS booking
FROM (FROM order_line QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1)
WHERE payment_mode = 'F' AND delivery_day >= $today - 1
GROUP BY ALL
