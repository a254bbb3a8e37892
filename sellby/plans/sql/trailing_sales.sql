SELECT sku, org,
       coalesce(sum(quantity) FILTER (order_day >= $today - 2), 0)::BIGINT AS units_2d,
       count(DISTINCT order_day) FILTER (order_day >= $today - 2) AS days_2d,
       coalesce(sum(quantity), 0)::BIGINT AS units_4d,
       count(DISTINCT order_day) AS days_4d
FROM order_line
WHERE payment_mode = 'F' AND order_day BETWEEN $today - 4 AND $today - 1
GROUP BY sku, org
HAVING days_2d > 0
