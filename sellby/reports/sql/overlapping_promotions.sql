SELECT a.promotion_id AS first_id, b.promotion_id AS second_id, a.price_id,
       greatest(a.start_epoch, b.start_epoch) AS overlap_start,
       least(a.end_epoch, b.end_epoch) - overlap_start AS overlap_seconds,
       a.discount_pct IS DISTINCT FROM b.discount_pct AS conflicting
FROM promotion a
JOIN promotion b ON a.price_id = b.price_id AND a.promotion_id < b.promotion_id
WHERE a.end_epoch > a.start_epoch AND b.end_epoch > b.start_epoch
  AND a.start_epoch < b.end_epoch AND b.start_epoch < a.end_epoch
