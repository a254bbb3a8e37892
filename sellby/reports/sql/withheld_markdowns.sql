-- uses: scored_candidates clearance_result
SELECT sku, warehouse_id, expire_epoch, org, if(exempt_from = 'clearance', 'exempt', 'restricted') AS reason,
       days_to_ship, qty_to_clear, (round_even(least(max(raw_discount), 75) / 5, 0) * 5)::BIGINT AS withheld_discount,
       max(effective_cost * qty_to_clear) AS stock_cost
FROM scored_candidates
ANTI JOIN clearance_result USING (sku, warehouse_id, expire_epoch)
JOIN product USING (sku)
WHERE raw_discount > 0
GROUP BY ALL
