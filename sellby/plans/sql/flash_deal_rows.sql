-- uses: clearance_result
SELECT org AS sales_org_id, sku AS product_id, run_date AS date, 10::BIGINT AS quantity,
       round_even(qty_to_clear * 0.3::DOUBLE, 0)::BIGINT + 1 AS quantity_upper_limit, 99::BIGINT AS view_pos
FROM clearance_result
