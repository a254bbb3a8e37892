-- uses: promotion_calendar clearance_result offer_timetable
WITH limits AS (
    SELECT slot, org AS sales_org_id, sku AS product_id, count(*) AS merged_offers,
           sum(round_even(qty_to_clear * share, 0)::BIGINT + extra)::BIGINT AS units
    FROM (SELECT DISTINCT sku, warehouse_id, expire_epoch, org, qty_to_clear FROM clearance_result)
    JOIN offer_timetable USING (org)
    WHERE offer_date = $today
    GROUP BY ALL
)
SELECT c.* REPLACE (units AS limit_quantity), merged_offers
FROM promotion_calendar c
JOIN limits USING (slot, sales_org_id, product_id)
QUALIFY row_number() OVER (PARTITION BY slot, sales_org_id, product_id ORDER BY discount_percentage DESC) = 1
