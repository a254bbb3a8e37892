-- uses: availability_calendar
SELECT sku, org, sales_day, available = 0 AS sold_out
FROM availability_calendar
WHERE available IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sku, org, sales_day ORDER BY created_at DESC, available) = 1
