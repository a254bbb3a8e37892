-- uses: home_warehouses
SELECT h.sku, h.org, timezone(z.time_zone, h.created_at)::DATE + 1 AS sales_day, h.available,
       timezone('UTC', h.created_at) AS created_at, z.time_zone
FROM listing_history h
JOIN home_warehouses z USING (org)
WHERE h.day > DATE '2022-05-15'
