-- uses: rolling_run_rates paid_daily_units closed_days
WITH scored AS (
    SELECT r.org, r.sales_days, r.run_rate, coalesce(d.units, 0) AS actual,
           r.units / (SELECT 3 - count(*) FROM closed_days c
                      WHERE c.sku = r.sku AND c.org = r.org
                        AND c.order_day BETWEEN r.run_date - 3 AND r.run_date - 1) AS calendar_rate
    FROM rolling_run_rates r
    LEFT JOIN paid_daily_units d ON d.sku = r.sku AND d.org = r.org AND d.order_day = r.run_date
    ANTI JOIN closed_days x ON x.sku = r.sku AND x.org = r.org AND x.order_day = r.run_date
    WHERE r.run_date < $today
)
SELECT org, sales_days, count(*) AS predictions, sum(actual)::BIGINT AS actual_units,
       CASE WHEN actual_units > 0 THEN sum(run_rate) / actual_units END AS run_rate_bias,
       avg(abs(run_rate - actual)) AS run_rate_error,
       CASE WHEN actual_units > 0 THEN sum(calendar_rate) / actual_units END AS calendar_rate_bias,
       avg(abs(calendar_rate - actual)) AS calendar_rate_error
FROM scored
GROUP BY org, sales_days
