-- uses: clearance_result offer_timetable
SELECT offer_date, org, slot, start_time, end_time, count(*) AS offers, count(DISTINCT sku) AS skus,
       sum(round_even(qty_to_clear * share, 0)::BIGINT + extra)::BIGINT AS units
FROM clearance_result
JOIN offer_timetable USING (org)
GROUP BY ALL
