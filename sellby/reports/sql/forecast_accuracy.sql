-- uses: paid_daily_units
WITH rates AS (
    SELECT sku, org, warehouse_id, week_start, max(round((sold_this_week + sold_last_week) / 14)::BIGINT) AS rate
    FROM forecast
    JOIN warehouse_dim USING (warehouse_id)
    WHERE selling_local = 'Y' AND sold_this_week + sold_last_week IS NOT NULL AND org IS NOT NULL
      AND week_start <= $today - 7
    GROUP BY ALL
), compared AS (
    SELECT p.*, (SELECT coalesce(sum(units), 0) FROM paid_daily_units u
                 WHERE u.sku = p.sku AND u.org = p.org
                   AND u.order_day BETWEEN p.week_start AND p.week_start + 6) AS actual
    FROM (SELECT sku, org, week_start, 7 * sum(rate) AS planned FROM rates GROUP BY ALL) p
)
SELECT org, week_start, count(*) AS skus, sum(planned)::BIGINT AS planned_units,
       sum(actual)::BIGINT AS actual_units, sum(abs(planned - actual))::BIGINT AS absolute_error,
       CASE WHEN actual_units > 0 THEN absolute_error / actual_units END AS error_ratio
FROM compared
GROUP BY org, week_start
