-- uses: promotion_calendar expiry_price_upload
WITH offered AS (
    SELECT sales_org_id AS org, product_id AS sku,
           coalesce(sum(limit_quantity) FILTER (reason = 'Clearance'), 0)::BIGINT AS clearance_units,
           coalesce(sum(limit_quantity) FILTER (reason <> 'Clearance'), 0)::BIGINT AS expiry_units,
           min(discount_percentage) AS low_discount, max(discount_percentage) AS high_discount,
           count(DISTINCT reason) = 2 AS in_both
    FROM (FROM promotion_calendar UNION ALL BY NAME FROM expiry_price_upload)
    GROUP BY ALL
), sellable AS (
    SELECT org, sku, sum(available_qty) AS units
    FROM inventory JOIN warehouse_dim USING (warehouse_id)
    WHERE available_qty > 0
    GROUP BY ALL
)
SELECT org, sku, clearance_units, expiry_units, coalesce(units, 0)::BIGINT AS sellable_units, low_discount,
       high_discount, in_both, clearance_units + expiry_units > sellable_units AS overcommitted
FROM offered
LEFT JOIN sellable USING (org, sku)
