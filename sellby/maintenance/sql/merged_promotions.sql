-- uses: regional_price_export home_warehouses
WITH stored AS (
    SELECT price_id, start_epoch, end_epoch, discount_pct, is_flash, limit_quantity
    FROM promotion
    QUALIFY row_number() OVER (PARTITION BY price_id, start_epoch ORDER BY promotion_id DESC) = 1
), offered AS (
    SELECT c.price_id, epoch(timezone(z.time_zone, e.start_time::TIMESTAMP))::BIGINT AS start_epoch,
           epoch(timezone(z.time_zone, e.end_time::TIMESTAMP))::BIGINT AS end_epoch,
           e.discount_percentage::DOUBLE AS discount_pct, e.is_lighting_deal AS is_flash, e.limit_quantity
    FROM regional_price_export e
    JOIN product_price c ON c.sku = e.product_id AND c.org = e.sales_org_id
    JOIN home_warehouses z ON z.org = e.sales_org_id
    QUALIFY row_number() OVER (PARTITION BY c.price_id, start_epoch
                               ORDER BY discount_pct DESC, e.limit_quantity DESC) = 1
)
SELECT o.*, if(s.price_id IS NULL, 'inserted', 'updated') AS action
FROM offered o LEFT JOIN stored s USING (price_id, start_epoch)
UNION ALL
SELECT *, 'kept' FROM stored ANTI JOIN offered USING (price_id, start_epoch)
