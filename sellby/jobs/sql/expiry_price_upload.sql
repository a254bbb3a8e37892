-- uses: expiry_review_rows
SELECT org AS sales_org_id, product_id, discount_percentage, special_price, max_order_quantity, start_time,
       end_time, is_lighting_deal, price_priority, reason, limit_quantity
FROM expiry_review_rows
