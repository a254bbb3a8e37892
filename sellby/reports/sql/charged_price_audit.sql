-- uses: current_purchases
WITH charged AS (
    SELECT l.org, l.order_day, l.quantity, l.unit_price, p.floor_price, coalesce(c.base_price, c.price) AS list_price,
           coalesce((SELECT max(o.discount_pct) FROM promotion o
                     WHERE o.price_id = c.price_id AND o.start_epoch <= epoch(l.ordered_at)
                       AND epoch(l.ordered_at) < o.end_epoch), 0) AS discount
    FROM current_purchases l
    LEFT JOIN product_price c ON c.sku = l.sku AND c.org = l.org
    LEFT JOIN product p ON p.sku = l.sku
), judged AS (
    SELECT *, round_even(unit_price * 100, 0) AS paid, round_even(list_price * (100 - discount), 0) AS due,
           CASE WHEN unit_price IS NULL OR (list_price > 0) IS NOT TRUE THEN 'unpriced'
                WHEN paid > due + 1 THEN 'overcharged'
                WHEN paid < due - 1 THEN 'undercharged'
                WHEN discount > 0 THEN 'on_offer' ELSE 'regular' END AS outcome
    FROM charged
)
SELECT org, order_day, outcome, count(*) AS lines, sum(quantity)::BIGINT AS units,
       (sum(quantity * (paid - due)::BIGINT) FILTER (outcome <> 'unpriced'))::BIGINT AS gap_cents,
       coalesce(sum(quantity) FILTER (unit_price < floor_price), 0)::BIGINT AS below_floor_units
FROM judged
GROUP BY org, order_day, outcome
