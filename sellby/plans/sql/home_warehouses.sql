SELECT org, warehouse_id, time_zone
FROM warehouse_dim
WHERE org IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY org ORDER BY warehouse_id) = 1
