-- uses: clearance_pool
WITH baskets AS (
    SELECT DISTINCT order_id, sku FROM order_line WHERE payment_mode = 'F' AND quantity > 0
), together AS (
    SELECT a.sku, b.sku AS partner_sku, count(*) AS shared_orders
    FROM baskets a
    JOIN baskets b ON a.order_id = b.order_id AND a.sku <> b.sku
    WHERE a.sku IN (SELECT sku FROM clearance_pool)
    GROUP BY ALL
)
SELECT sku, row_number() OVER (PARTITION BY sku ORDER BY shared_orders DESC, partner_sku) AS partner_rank,
       partner_sku, shared_orders, shared_orders / sku_orders AS confidence
FROM together
JOIN (SELECT sku, count(*) AS sku_orders FROM baskets GROUP BY sku) USING (sku)
QUALIFY partner_rank <= 3
