-- uses: daily_sales availability_calendar
SELECT s.*, c.available
FROM daily_sales s
LEFT JOIN availability_calendar c ON c.sku = s.sku AND c.org = s.org AND c.sales_day = s.order_day
