-- uses: booking_allocation
WITH RECURSIVE pace AS (
    SELECT sku, org, sum(quantity) AS units
    FROM order_line
    WHERE payment_mode = 'F' AND order_day BETWEEN $today - 14 AND $today - 1
    GROUP BY ALL
), queued AS (
    SELECT a.*, (cutoff_epoch - $now) // 86400 AS days_left,
           greatest(coalesce(units, 0), 0)::BIGINT AS units_14d,
           row_number() OVER (PARTITION BY sku, org ORDER BY cutoff_epoch, warehouse_id) AS place
    FROM booking_allocation a
    LEFT JOIN pace USING (sku, org)
), selling (sku, org, place, sold_before, sold_units) AS (
    SELECT DISTINCT sku, org, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM queued
    UNION ALL
    SELECT q.sku, q.org, q.place, s.sold_before + s.sold_units,
           least(q.free_units, q.units_14d * q.days_left // 14 - s.sold_before - s.sold_units)
    FROM selling s
    JOIN queued q ON q.sku = s.sku AND q.org = s.org AND q.place = s.place + 1
)
SELECT sku, warehouse_id, expire_epoch, org, days_left, units_14d, free_units, sold_units,
       free_units - sold_units AS waste_units
FROM queued
JOIN selling USING (sku, org, place)
