-- uses: waste_projection paid_daily_units
WITH listings AS (
    SELECT sku, org, greatest(sum(units), 0)::BIGINT AS units_14d, sum(sold_units)::BIGINT AS usable_units,
           sum(waste_units)::BIGINT AS waste_units
    FROM (SELECT sku, org, 0 AS units, sold_units, waste_units FROM waste_projection
          UNION ALL
          SELECT sku, org, units, 0, 0 FROM paid_daily_units WHERE order_day BETWEEN $today - 14 AND $today - 1)
    GROUP BY ALL
), cutoffs AS (
    SELECT sku, org, days_left, sum(sold_units) OVER (PARTITION BY sku, org ORDER BY days_left) AS sold_by_then
    FROM (SELECT sku, org, days_left, sold_units FROM waste_projection
          UNION ALL
          SELECT sku, org, shelf_life - outbound_days, 0 FROM listings JOIN product USING (sku))
)
SELECT sku, org, buyer_id, shelf_life - outbound_days AS selling_days, units_14d, usable_units, waste_units,
       usable_units * 14 / nullif(units_14d, 0) AS cover_days,
       (SELECT min(l.units_14d * c.days_left // 14 - c.sold_by_then)::BIGINT FROM cutoffs c
        WHERE c.sku = l.sku AND c.org = l.org AND c.days_left >= p.shelf_life - p.outbound_days) AS max_order_units
FROM listings l
JOIN product p USING (sku)
WHERE check_shelf_life = 1 AND selling_days > 0
