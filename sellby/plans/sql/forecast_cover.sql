-- uses: clearance_candidates
SELECT DISTINCT sku, warehouse_id, expire_epoch, daily_rate, org, qty_to_clear, days_to_ship,
       round_even(qty_to_clear / nullif(daily_rate, 0), 0)::BIGINT AS cover_days,
       cover_days > days_to_ship AS outlasts_window
FROM clearance_candidates
