WITH days AS (
    SELECT sku, warehouse_id, day, max(avg_cost) AS avg_cost
    FROM cost_history
    WHERE avg_cost IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT * FROM days
    QUALIFY avg_cost IS DISTINCT FROM lag(avg_cost) OVER (PARTITION BY sku, warehouse_id ORDER BY day)
), periods AS (
    SELECT sku, warehouse_id, day AS valid_from,
           lead(day) OVER (PARTITION BY sku, warehouse_id ORDER BY day) AS valid_to, avg_cost
    FROM starts
)
SELECT p.*, count(*) AS snapshot_days
FROM periods p
JOIN days d USING (sku, warehouse_id)
WHERE d.day >= p.valid_from AND (p.valid_to IS NULL OR d.day < p.valid_to)
GROUP BY ALL
