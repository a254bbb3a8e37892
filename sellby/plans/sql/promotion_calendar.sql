-- uses: clearance_result offer_timetable
SELECT slot, org AS sales_org_id, sku AS product_id, discount AS discount_percentage,
       floor_price AS special_price, 5::BIGINT AS max_order_quantity, start_time, end_time,
       if(slot IN ('main', 'evening'), 'Y', 'N') AS is_lighting_deal, price_priority, 'Clearance' AS reason,
       round_even(qty_to_clear * share, 0)::BIGINT + extra AS limit_quantity, storage_type
FROM clearance_result
JOIN offer_timetable USING (org)
WHERE offer_date = $today
