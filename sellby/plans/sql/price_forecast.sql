SELECT DISTINCT f.sku, c.org, coalesce(c.base_price, c.price) AS base_price, c.cost, c.price_code,
       p.storage_type,
       CASE WHEN regexp_full_match(p.catalogue_num, '[0-9]{1,9}')
            THEN try_cast(p.catalogue_num AS BIGINT) END AS category_num,
       f.sold_this_week, f.sold_last_week,
       round((f.sold_this_week + f.sold_last_week) / 14)::BIGINT AS daily_rate
FROM forecast f
JOIN product p ON p.sku = f.sku
JOIN warehouse_dim w ON w.warehouse_id = f.warehouse_id
LEFT JOIN product_price c ON c.sku = f.sku AND c.org = w.org
WHERE f.selling_local = 'Y' AND isodow(f.week_start) = 2 AND f.week_start BETWEEN $today - 6 AND $today
  AND p.segment IN ('chinese', 'mainstream', 'japanese', 'korean')
  AND p.catalogue_num[:2] NOT IN ('01', '02')
