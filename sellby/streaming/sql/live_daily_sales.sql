SELECT sku, org, order_day, count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       count(*) FILTER (epoch_us(loaded_at) - epoch_us(ordered_at) > 86400000000) AS late_rows
FROM (SELECT DISTINCT * FROM order_line)
WHERE payment_mode = 'F'
GROUP BY ALL
