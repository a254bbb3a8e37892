-- uses: clearance_pool
WITH sold AS (
    SELECT sku, org, sum(quantity) AS units
    FROM order_line
    WHERE payment_mode = 'F' AND quantity > 0 AND epoch(ordered_at) >= epoch($today - 1)
    GROUP BY ALL
), queued AS (
    SELECT b.sku, w.map_org AS org, b.quantity, b.cutoff_epoch, coalesce(s.units, 0)::BIGINT AS sold_units,
           sum(b.quantity) OVER (PARTITION BY b.sku, w.map_org ORDER BY b.cutoff_epoch, b.warehouse_id) AS upto
    FROM clearance_pool b
    JOIN warehouse_dim w USING (warehouse_id)
    LEFT JOIN sold s ON s.sku = b.sku AND s.org = w.map_org
    WHERE b.quantity > 0 AND w.map_org IS NOT NULL
)
SELECT sku, org, sum(quantity)::BIGINT AS pool_units, sold_units,
       greatest(pool_units - sold_units, 0) AS remaining_units,
       count(*) FILTER (upto <= sold_units) AS cleared_batches,
       min(cutoff_epoch) FILTER (upto > sold_units) AS next_cutoff_epoch
FROM queued
GROUP BY sku, org, sold_units
