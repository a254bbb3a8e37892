-- uses: escalated_markdowns
WITH scored AS (
    SELECT 'current' AS policy, org, qty_to_clear, raw_discount AS value FROM escalated_markdowns
    UNION ALL
    SELECT 'ease_fast_sellers', org, qty_to_clear,
           if(sell_through >= 2, round_even(previous_discount * 0.9::DOUBLE / 5, 0) * 5, raw_discount)
    FROM escalated_markdowns
    UNION ALL
    SELECT 'escalate_unsold', org, qty_to_clear,
           if(sell_through IS NULL, previous_discount + 4 * step, raw_discount)
    FROM escalated_markdowns
), offered AS (
    SELECT policy, org, CASE WHEN value > 0 THEN qty_to_clear END AS qty,
           round_even(least(value, 75) / 5, 0) * 5 AS discount
    FROM scored
)
SELECT policy, org, count(qty) AS offered_rows, coalesce(sum(qty), 0)::BIGINT AS units,
       count(qty) FILTER (discount = 75) AS capped_rows, sum(discount * qty) / sum(qty) AS mean_discount
FROM offered
GROUP BY ALL
