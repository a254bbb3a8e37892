-- uses: listed_stock daily_bookings expiry_alerts expiry_discounts
WITH booked AS (
    SELECT s.*, coalesce(k.booking, 0)::BIGINT AS booking
    FROM listed_stock s
    LEFT JOIN (SELECT sku, org, sum(booking) AS booking FROM daily_bookings GROUP BY ALL) k USING (sku, org)
), net AS (
    SELECT *,
           CASE WHEN org IS NULL THEN quantity - booking
                WHEN bool_and(quantity IS NOT NULL) OVER so_far THEN sum(quantity - booking) OVER so_far
           END::BIGINT AS running_total
    FROM booked
    WINDOW so_far AS (PARTITION BY sku, warehouse_id ORDER BY expire_epoch, inventory_warehouse_id
                      ROWS UNBOUNDED PRECEDING)
), verdicts AS (
    SELECT DISTINCT sku, warehouse_id, expire_epoch, a.inventory_warehouse_id, a.alert, d.discount,
           CASE WHEN a.alert = 'Y' THEN a.amount_to_clear END AS surplus
    FROM expiry_alerts a
    JOIN expiry_discounts d USING (sku, warehouse_id, expire_epoch)
    WHERE a.inventory_warehouse_id IS NOT DISTINCT FROM d.inventory_warehouse_id
)
SELECT sku, warehouse_id, expire_epoch, n.inventory_warehouse_id, n.org, v.alert, n.quantity, n.booking,
       n.running_total, coalesce(v.surplus, n.running_total) AS amount_to_clear, v.discount
FROM net n
JOIN verdicts v USING (sku, warehouse_id, expire_epoch)
JOIN product p USING (sku)
WHERE v.inventory_warehouse_id IS NOT DISTINCT FROM n.inventory_warehouse_id
  AND v.discount > 0 AND p.exempt_from IS DISTINCT FROM 'expiry'
