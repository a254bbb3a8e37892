WITH span AS (
    SELECT epoch($today - 34)::BIGINT AS opens, epoch($today)::BIGINT AS closes
), running AS (
    SELECT price_id, greatest(start_epoch, opens) AS starts, least(end_epoch, closes) AS ends
    FROM promotion, span
    WHERE discount_pct > 0 AND end_epoch IS NOT NULL AND starts < ends
), pieces AS (
    SELECT price_id, edge AS starts, lead(edge) OVER (PARTITION BY price_id ORDER BY edge) AS ends
    FROM (SELECT DISTINCT price_id, unnest([starts, ends]) AS edge FROM running)
), promoted AS (
    SELECT price_id, sum(ends - starts)::BIGINT AS promoted_seconds
    FROM pieces p
    WHERE EXISTS (FROM running r WHERE r.price_id = p.price_id AND r.starts <= p.starts AND p.ends <= r.ends)
    GROUP BY ALL
), lines AS (
    SELECT price_id, quantity,
           EXISTS (FROM running r WHERE r.price_id = c.price_id
                   AND r.starts <= epoch(ordered_at) AND epoch(ordered_at) < r.ends) AS on_offer
    FROM order_line JOIN product_price c USING (sku, org), span
    WHERE payment_mode = 'F' AND opens <= epoch(ordered_at) AND epoch(ordered_at) < closes
)
SELECT sku, org, promoted_seconds,
       coalesce(sum(quantity) FILTER (on_offer), 0)::BIGINT AS promoted_units,
       coalesce(sum(quantity) FILTER (NOT on_offer), 0)::BIGINT AS regular_units,
       CASE WHEN regular_units > 0
            THEN (promoted_units / promoted_seconds) / (regular_units / (34 * 86400 - promoted_seconds))
       END AS uplift
FROM promoted
JOIN product_price USING (price_id)
LEFT JOIN lines USING (price_id)
GROUP BY sku, org, promoted_seconds
