-- uses: scored_candidates
SELECT sku, warehouse_id, org, expire_epoch, days_to_ship, qty_to_clear, gross_margin, window_fraction,
       raw_discount
FROM scored_candidates
WHERE previous_discount IS NULL
