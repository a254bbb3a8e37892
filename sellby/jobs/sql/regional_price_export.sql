-- uses: promotion_calendar export_regions
SELECT r.region, r.target_org::BIGINT AS sales_org_id, c.* EXCLUDE (slot, sales_org_id)
FROM promotion_calendar c
JOIN export_regions r ON r.source_org = c.sales_org_id
