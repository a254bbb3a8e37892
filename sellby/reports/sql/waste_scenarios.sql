-- uses: booking_allocation paid_daily_units
WITH RECURSIVE paces AS (
    SELECT sku, org, ($today - 1 - order_day) // 7 AS week, greatest(sum(units), 0)::BIGINT AS units
    FROM paid_daily_units
    WHERE order_day BETWEEN $today - 35 AND $today - 1
    GROUP BY ALL
), queued AS (
    SELECT a.*, (cutoff_epoch - $now) // 86400 AS days_left, coalesce(units, 0) * days_left // 7 AS demand,
           row_number() OVER (PARTITION BY sku, org, week ORDER BY cutoff_epoch, warehouse_id) AS place
    FROM (SELECT *, unnest(range(5)) AS week FROM booking_allocation) a
    LEFT JOIN paces USING (sku, org, week)
), selling (sku, org, week, place, sold_before, sold_units) AS (
    SELECT DISTINCT sku, org, week, 0::BIGINT, 0::BIGINT, 0::BIGINT FROM queued
    UNION ALL
    SELECT q.sku, q.org, q.week, q.place, s.sold_before + s.sold_units,
           least(q.free_units, q.demand - s.sold_before - s.sold_units)
    FROM selling s
    JOIN queued q ON q.sku = s.sku AND q.org = s.org AND q.week = s.week AND q.place = s.place + 1
)
SELECT sku, warehouse_id, expire_epoch, org, days_left, free_units, min(free_units - sold_units) AS least_waste,
       avg(free_units - sold_units) AS mean_waste, max(free_units - sold_units) AS most_waste,
       avg((sold_units < free_units)::INT) AS waste_chance
FROM queued
JOIN selling USING (sku, org, week, place)
GROUP BY ALL
