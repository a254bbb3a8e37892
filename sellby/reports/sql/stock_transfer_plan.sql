-- uses: waste_projection
WITH listings AS (
    SELECT sku, org, sum(waste_units) FILTER (days_left >= 3) AS surplus,
           if(sum(waste_units) = 0, max(units_14d) - sum(free_units), 0) AS need
    FROM waste_projection
    GROUP BY sku, org
), givers AS (
    SELECT *, sum(surplus) OVER (PARTITION BY sku ORDER BY surplus DESC, org) AS upto FROM listings WHERE surplus > 0
), takers AS (
    SELECT *, sum(need) OVER (PARTITION BY sku ORDER BY need DESC, org) AS upto FROM listings WHERE need > 0
)
SELECT sku, g.org AS from_org, t.org AS to_org,
       (least(g.upto, t.upto) - greatest(g.upto - g.surplus, t.upto - t.need))::BIGINT AS units
FROM givers g
JOIN takers t USING (sku)
WHERE units > 0
