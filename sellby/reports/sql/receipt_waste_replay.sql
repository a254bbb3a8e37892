-- uses: current_purchases
-- Receipts never change their order of precedence, so each in its turn takes the earliest unserved units of its time.
WITH RECURSIVE receipts AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY sku, org ORDER BY cutoff_epoch NULLS LAST, rec_id) AS turn
    FROM (SELECT r.rec_id, r.sku, r.warehouse_id, w.org, r.quantity, r.received_epoch,
                 nullif(r.expire_epoch, 0) - 86400 * p.outbound_days AS cutoff_epoch
          FROM inbound_item r
          JOIN warehouse_dim w USING (warehouse_id)
          LEFT JOIN product p USING (sku)
          WHERE r.quantity > 0 AND r.received_epoch <= $now AND w.org IS NOT NULL)
), replay(sku, org, turn, unserved, sold_units, last_sold) AS (
    SELECT sku, org, 0::BIGINT, list(micros ORDER BY micros), 0::BIGINT, NULL::BIGINT
    FROM (SELECT sku, org, epoch_us(ordered_at) AS micros, unnest(range(quantity)) FROM current_purchases)
    WHERE micros <= $now::BIGINT * 1000000
    GROUP BY sku, org
    UNION ALL
    SELECT sku, org, turn, unserved[:missed] || unserved[missed + sold + 1:], sold,
           CASE WHEN sold > 0 THEN unserved[missed + sold] END
    FROM (SELECT *, greatest(least(quantity, in_time - missed), 0) AS sold
          FROM (SELECT r.*, s.unserved,
                       len([t FOR t IN s.unserved IF t // 1000000 < r.received_epoch]) AS missed,
                       len([t FOR t IN s.unserved IF (t // 1000000 >= r.cutoff_epoch) IS NOT TRUE]) AS in_time
                FROM replay s
                JOIN receipts r ON r.sku = s.sku AND r.org = s.org AND r.turn = s.turn + 1))
)
SELECT rec_id, sku, warehouse_id, org, cutoff_epoch, quantity, coalesce(s.sold_units, 0) AS sold_units,
       if(cutoff_epoch <= $now, quantity - coalesce(s.sold_units, 0), 0) AS waste_units,
       quantity - coalesce(s.sold_units, 0) - waste_units AS left_units, make_timestamp(last_sold) AS last_sold_at
FROM receipts
LEFT JOIN replay s USING (sku, org, turn)
