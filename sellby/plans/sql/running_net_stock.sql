-- uses: listed_stock daily_bookings
WITH booked AS (
    SELECT s.*, k.order_day AS booking_day, coalesce(k.booking, 0) AS booking
    FROM listed_stock s
    LEFT JOIN daily_bookings k ON k.sku = s.sku AND k.org = s.org
)
SELECT sku, warehouse_id, expire_epoch, inventory_warehouse_id, booking_day, org, physical_warehouse,
       quantity, available_qty, booking,
       CASE WHEN org IS NULL THEN quantity - booking
            WHEN bool_and(quantity IS NOT NULL) OVER so_far THEN sum(quantity - booking) OVER so_far
       END::BIGINT AS running_total
FROM booked
WINDOW so_far AS (PARTITION BY sku, warehouse_id ORDER BY expire_epoch, inventory_warehouse_id, booking_day
                  ROWS UNBOUNDED PRECEDING)
