-- uses: scored_candidates
SELECT sku, warehouse_id, org, expire_epoch, days_to_ship, qty_to_clear, previous_discount, step, window_days,
       sell_through, raw_discount
FROM scored_candidates
WHERE previous_discount IS NOT NULL
