-- uses: recommendations
WITH RECURSIVE path AS (
    SELECT sku, warehouse_id, expire_epoch, qty_to_clear, days_to_ship, shelf_life,
           greatest(units_4d, 0) / 4 AS rate, 0::BIGINT AS run, max(discount) AS discount
    FROM recommendations
    GROUP BY ALL
    UNION ALL
    SELECT sku, warehouse_id, expire_epoch, qty_to_clear, days_to_ship, shelf_life, rate, run + 1,
           (round_even(least(discount + step * CASE WHEN pace >= 0.95 THEN 0 WHEN pace >= 0.85 THEN 1
                                                    WHEN pace >= 0.75 THEN 2 WHEN pace >= 0.65 THEN 3
                                                    ELSE 4 END, 75) / 5, 0) * 5)::BIGINT
    FROM (
        SELECT *, qty_to_clear - rate * (run + 1) AS remaining, days_to_ship - (run + 1) AS days,
               rate * days / nullif(remaining, 0) AS pace,
               CASE WHEN shelf_life <= 21 THEN 5 WHEN days <= 30 THEN 2.5 ELSE 1.25 END::DOUBLE AS step
        FROM path
    )
    WHERE remaining > 0 AND days >= 0
)
SELECT sku, warehouse_id, expire_epoch, arg_min(discount, run) AS start_discount, max(run) AS runs,
       arg_max(discount, run) AS final_discount, min(run) FILTER (discount = 75) AS capped_run
FROM path
GROUP BY ALL
