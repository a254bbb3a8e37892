-- uses: flash_deal_rows export_regions
SELECT r.region, d.* EXCLUDE (sales_org_id)
FROM flash_deal_rows d
JOIN export_regions r ON r.source_org = d.sales_org_id
