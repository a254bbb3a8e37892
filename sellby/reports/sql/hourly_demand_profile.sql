-- uses: home_warehouses
WITH hours AS (
    SELECT org, isodow(timezone(time_zone, ordered_at)) - 1 AS local_weekday,
           hour(timezone(time_zone, ordered_at)) AS local_hour,
           count(DISTINCT order_id) AS orders, sum(quantity)::BIGINT AS units
    FROM order_line
    JOIN home_warehouses USING (org)
    WHERE payment_mode = 'F' AND quantity > 0
    GROUP BY ALL
)
SELECT *, units / (sum(units) OVER (PARTITION BY org, local_weekday))::DOUBLE AS day_share
FROM hours
