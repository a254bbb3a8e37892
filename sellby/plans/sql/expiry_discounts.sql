-- uses: expiry_alerts sku_master
WITH costed AS (
    SELECT a.*, p.shelf_life, s.base_price,
           CASE WHEN s.avg_cost > s.cost THEN s.avg_cost ELSE s.cost END AS effective_cost,
           round_even((1 - effective_cost / nullif(s.base_price, 0)) * 100, 0) / 100 * 100 AS m,
           a.days_left / nullif(p.shelf_life - p.outbound_days, 0) AS f
    FROM expiry_alerts a
    JOIN product p ON p.sku = a.sku
    LEFT JOIN sku_master s ON s.sku = a.sku AND s.warehouse_id = a.inventory_warehouse_id
)
SELECT sku, warehouse_id, expire_epoch, inventory_warehouse_id, booking_day, alert, effective_cost,
       m AS gross_margin,
       CASE WHEN alert = 'Y' AND days_left < shelf_life THEN 5 * round_even(
                (m - m * f) / nullif(100 - m * f, 0) * 100 * ((doi - days_left) / nullif(doi, 0)) / 5, 0)
            WHEN alert = 'N/A' THEN CASE WHEN m >= 38 THEN 15 WHEN m >= 32 THEN 10 ELSE 5 END
            ELSE 0
       END::BIGINT AS discount,
       round_even(base_price * (100 - discount) / 100 * 100, 0) / 100 AS promo_price
FROM costed
