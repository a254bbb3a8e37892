-- uses: home_warehouses
WITH costs AS (
    SELECT sku, org, day, max(avg_cost) AS cost
    FROM cost_history JOIN home_warehouses USING (warehouse_id)
    WHERE avg_cost IS NOT NULL
    GROUP BY ALL
)
SELECT l.org, l.department, l.order_day, sum(quantity)::BIGINT AS units,
       coalesce(sum(quantity) FILTER (cost IS NULL), 0)::BIGINT AS uncosted_units,
       coalesce(sum(quantity) FILTER (unit_price < cost), 0)::BIGINT AS below_cost_units,
       coalesce(sum(quantity * unit_price) FILTER (cost IS NOT NULL), 0) AS revenue,
       coalesce(sum(quantity * cost), 0) AS cost_of_goods
FROM order_line l
ASOF LEFT JOIN costs c ON c.sku = l.sku AND c.org = l.org AND c.day <= l.order_day
WHERE payment_mode = 'F' AND quantity > 0 AND unit_price IS NOT NULL
GROUP BY ALL
