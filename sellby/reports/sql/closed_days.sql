-- uses: availability_calendar
SELECT sku, org, sales_day AS order_day
FROM availability_calendar
GROUP BY ALL
HAVING bool_and(available IS NOT DISTINCT FROM 0)
