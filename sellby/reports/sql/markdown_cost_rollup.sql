-- uses: clearance_result
WITH marked AS (
    SELECT r.*, p.catalogue_num[:2] AS department
    FROM clearance_result r
    JOIN product p USING (sku)
    QUALIFY row_number() OVER (PARTITION BY sku, warehouse_id, expire_epoch ORDER BY discount DESC) = 1
)
SELECT CASE grouping(org, department) WHEN 0 THEN 'department' WHEN 1 THEN 'org' ELSE 'total' END AS level,
       org, department, count(*) AS batches, count(DISTINCT sku) AS skus, sum(qty_to_clear)::BIGINT AS units,
       sum(qty_to_clear * base_price) AS list_value,
       sum(qty_to_clear * base_price * discount / 100) AS markdown_value
FROM marked
GROUP BY ROLLUP (org, department)
HAVING count(*) > 0
