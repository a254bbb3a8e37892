-- uses: candidate_workings previous_discounts trailing_sales
SELECT c.*, d.previous_discount, t.days_2d, t.days_4d,
       coalesce(t.units_2d, 0) AS units_2d, coalesce(t.units_4d, 0) AS units_4d,
       days_to_ship / nullif(reminder_days - outbound_days, 0) AS window_fraction,
       CASE WHEN shelf_life <= 21 THEN 5 WHEN days_to_ship <= 30 THEN 2.5 ELSE 1.25 END::DOUBLE AS step,
       coalesce(category_num BETWEEN 1300 AND 1399, false) AS chilled,
       if(days_to_ship >= if(chilled, 21, 30), 4, 2)::BIGINT AS window_days,
       (if(window_days = 4, t.units_4d / t.days_4d, t.units_2d / t.days_2d) * days_to_ship - if(chilled, 2, 0))
           / qty_to_clear AS sell_through,
       CASE WHEN previous_discount IS NULL THEN 5 * floor((gross_margin - gross_margin * window_fraction)
                / nullif(100 - gross_margin * window_fraction, 0) * 100 / 5)
            WHEN sell_through IS NULL THEN 0
            ELSE previous_discount + step * CASE WHEN sell_through >= 0.95 THEN 0
                                                 WHEN sell_through >= 0.85 THEN 1
                                                 WHEN sell_through >= 0.75 THEN 2
                                                 WHEN sell_through >= 0.65 THEN 3 ELSE 4 END
       END AS raw_discount
FROM candidate_workings c
LEFT JOIN previous_discounts d USING (sku, org)
LEFT JOIN trailing_sales t USING (sku, org)
