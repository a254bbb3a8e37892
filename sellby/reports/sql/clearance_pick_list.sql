-- uses: clearance_pool
SELECT sku, warehouse_id, expire_epoch, cutoff_epoch, quantity,
       row_number() OVER (ORDER BY warehouse_id, cutoff_epoch, sku) AS position,
       row_number() OVER in_warehouse AS warehouse_position,
       (sum(coalesce(quantity, 0)) OVER in_warehouse)::BIGINT AS cumulative_units
FROM clearance_pool
WINDOW in_warehouse AS (PARTITION BY warehouse_id ORDER BY cutoff_epoch, sku)
