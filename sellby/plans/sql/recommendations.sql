-- uses: scored_candidates
SELECT s.*, $today AS run_date,
       if(previous_discount IS NOT NULL AND window_days = 2, sell_through, 0) AS reported_sell_through,
       (round_even(least(raw_discount, 75) / 5, 0) * 5)::BIGINT AS discount,
       round_even(base_price * (100 - discount) / 100 * 100, 0) / 100 AS promo_price,
       promo_price - 0.01::DOUBLE AS shelf_price,
       round_even((1 - effective_cost / nullif(shelf_price, 0)) * 100, 0) / 100 * 100 AS markdown_margin,
       coalesce(p.floor_price, 0) AS floor_price,
       if(promo_price >= coalesce(p.floor_price, 0), 'algo', 'change') AS price_class,
       if(price_class = 'algo', 'N', 'Y') AS price_priority
FROM scored_candidates s
JOIN product p USING (sku)
WHERE raw_discount > 0 AND p.exempt_from IS DISTINCT FROM 'clearance'
  AND (category_num = 17 AND price_code = 'Turf') IS NOT TRUE
