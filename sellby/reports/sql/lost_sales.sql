-- uses: daily_states paid_daily_units
SELECT s.sku, s.org, count(*) FILTER (sold_out) AS out_days, count(*) FILTER (NOT sold_out) AS open_days,
       coalesce(sum(units) FILTER (sold_out), 0)::BIGINT AS out_units,
       coalesce(sum(units) FILTER (NOT sold_out), 0)::BIGINT AS open_units,
       greatest(open_units * out_days - out_units * open_days, 0) / nullif(open_days, 0) AS lost_units
FROM daily_states s
LEFT JOIN paid_daily_units u ON u.sku = s.sku AND u.org = s.org AND u.order_day = s.sales_day
WHERE s.sales_day BETWEEN $today - 35 AND $today - 1
GROUP BY s.sku, s.org
HAVING out_days > 0
