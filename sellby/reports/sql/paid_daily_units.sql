SELECT sku, org, order_day, coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(quantity) FILTER (quantity > 0), 0)::BIGINT AS purchased_units
FROM order_line
WHERE payment_mode = 'F'
GROUP BY ALL
