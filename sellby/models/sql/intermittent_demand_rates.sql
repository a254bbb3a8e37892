-- uses: paid_daily_units
WITH weighted AS (
    SELECT sku, org, units, order_day - coalesce(lag(order_day) OVER by_day, $today - 36) AS gap,
           pow(0.9::DOUBLE, count(*) OVER (PARTITION BY sku, org) - row_number() OVER by_day)
               * if(row_number() OVER by_day = 1, 1, 0.1::DOUBLE) AS weight
    FROM paid_daily_units
    WHERE units > 0 AND order_day BETWEEN $today - 35 AND $today - 1
    WINDOW by_day AS (PARTITION BY sku, org ORDER BY order_day)
)
SELECT sku, org, count(*) AS demand_days, sum(weight * units) AS smoothed_size, sum(weight * gap) AS smoothed_gap,
       smoothed_size / smoothed_gap AS daily_rate
FROM weighted
GROUP BY sku, org
