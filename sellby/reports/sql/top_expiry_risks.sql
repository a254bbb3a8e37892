-- uses: waste_projection
WITH wasted AS (
    SELECT sku, org, sum(waste_units)::BIGINT AS units, min(days_left) FILTER (waste_units > 0) AS first_days_left
    FROM waste_projection
    GROUP BY ALL
), valued AS (
    SELECT w.*, p.buyer_id,
           units * round_even(if(c.avg_cost > c.cost, c.avg_cost, c.cost) * 100, 0)::BIGINT AS waste_cents
    FROM wasted w
    JOIN product_price c USING (sku, org)
    JOIN product p USING (sku)
)
SELECT buyer_id, row_number() OVER (PARTITION BY buyer_id ORDER BY waste_cents DESC, sku, org) AS risk_rank,
       sku, org, units AS waste_units, waste_cents, first_days_left
FROM valued
WHERE waste_cents > 0
QUALIFY risk_rank <= 10
