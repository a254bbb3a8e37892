-- uses: paid_daily_units closed_days
WITH counted AS (
    SELECT *, order_day + unnest([1, 2, 3]) AS run_date
    FROM paid_daily_units ANTI JOIN closed_days USING (sku, org, order_day)
)
SELECT sku, org, run_date, count(*) AS sales_days, sum(units)::BIGINT AS units,
       sum(units)::DOUBLE / count(*) AS run_rate
FROM counted
WHERE run_date <= $today
GROUP BY ALL
