-- uses: batch_quantities delivery_bookings
WITH queued AS (
    SELECT b.*, w.org, greatest(coalesce(k.booking, 0), 0) AS demand,
           sum(b.quantity) OVER (PARTITION BY b.sku, w.org ORDER BY b.cutoff_epoch, b.warehouse_id)
               - b.quantity AS ahead
    FROM batch_quantities b
    JOIN warehouse_dim w USING (warehouse_id)
    LEFT JOIN delivery_bookings k ON k.sku = b.sku AND k.org = w.org
    WHERE b.quantity > 0 AND b.cutoff_epoch > $now AND w.is_active = 1 AND w.org IS NOT NULL
)
SELECT sku, warehouse_id, expire_epoch, org, cutoff_epoch, quantity,
       least(quantity, greatest(demand - ahead, 0))::BIGINT AS booked_units,
       quantity - booked_units AS free_units
FROM queued
