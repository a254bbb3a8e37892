-- uses: promotion_sales home_warehouses
WITH finished AS (
    SELECT org, hour(timezone(time_zone, to_timestamp(start_epoch))) AS start_hour,
           is_flash IS NOT DISTINCT FROM 'Y' AS flash, units, limit_quantity, end_epoch - start_epoch AS length
    FROM promotion
    JOIN promotion_sales USING (promotion_id)
    JOIN home_warehouses USING (org)
    WHERE lower(trim(reason, ' ')) = 'clearance' AND limit_quantity > 0
      AND start_epoch < end_epoch AND end_epoch <= $now
)
SELECT org, start_hour, flash, count(*) AS offers, count(*) FILTER (units <= 0) AS unsold_offers,
       count(*) FILTER (units >= limit_quantity) AS sold_out_offers, sum(limit_quantity)::BIGINT AS offered_units,
       sum(least(greatest(units, 0), limit_quantity))::BIGINT AS sold_units,
       sold_units / offered_units AS fill_rate, sold_units * 3600 / sum(length)::DOUBLE AS units_per_offer_hour
FROM finished
GROUP BY org, start_hour, flash
