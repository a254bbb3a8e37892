-- uses: expiry_report expiry_price_upload clearance_result
-- uses: regional_price_export regional_flash_deal_export export_regions
WITH written (output, region, sku, units) AS (
    SELECT 'expiry_report', 'ALL', sku, amount_to_clear FROM expiry_report
    UNION ALL SELECT 'expiry_upload', 'ALL', product_id, limit_quantity FROM expiry_price_upload
    UNION ALL SELECT 'clearance_result', 'ALL', sku, qty_to_clear FROM clearance_result
    UNION ALL SELECT 'prices', region, product_id, limit_quantity FROM regional_price_export
    UNION ALL SELECT 'flash_deals', region, product_id, quantity_upper_limit FROM regional_flash_deal_export
), expected (output, region) AS (
    SELECT unnest(['expiry_report', 'expiry_upload', 'clearance_result']), 'ALL'
    UNION ALL SELECT unnest(['prices', 'flash_deals']), region FROM export_regions
)
SELECT output, region, count(sku) AS row_count, count(DISTINCT sku) AS skus,
       coalesce(sum(units), 0)::BIGINT AS units
FROM expected
LEFT JOIN written USING (output, region)
GROUP BY ALL
