SELECT i.sku, i.warehouse_id, w.org, w.warehouse_id || ' - ' || w.title AS warehouse,
       p.name, p.name_en, p.catalogue_num, c.price_code, p.segment,
       p.buyer_id || ' - ' || p.buyer_name AS owner,
       p.catalogue_num[:2] || '-' || p.department_label AS department,
       p.catalogue_num[:4] || '-' || p.category_label AS category,
       coalesce(p.sub_catalogue_num[:6] || '-' || p.sub_category_label, '') AS sub_category,
       p.storage_type, p.status, p.tier,
       c.price, coalesce(c.base_price, c.price) AS base_price, c.cost, c.avg_cost, i.available_qty
FROM inventory i
JOIN product p ON p.sku = i.sku
LEFT JOIN warehouse_dim w ON w.warehouse_id = i.warehouse_id
LEFT JOIN product_price c ON c.sku = i.sku AND c.org = w.org AND c.has_cost_record
WHERE p.catalogue_num LIKE '13%' AND p.storage_type = 'R'
  AND p.segment IN ('chinese', 'mainstream', 'japanese', 'korean')
