-- uses: daily_states
WITH spells AS (
    SELECT sku, org, min(sales_day) AS first_day, max(sales_day) AS last_day, count(*) AS days
    FROM (
        SELECT *, sales_day - (row_number() OVER (PARTITION BY sku, org ORDER BY sales_day))::INTEGER AS spell
        FROM daily_states
        WHERE sold_out
    )
    GROUP BY sku, org, spell
)
SELECT s.*, n.sales_day IS NOT NULL AS recovered
FROM spells s
LEFT JOIN daily_states n ON n.sku = s.sku AND n.org = s.org AND n.sales_day = s.last_day + 1
