WITH instants AS (
    SELECT sku, org, timezone('UTC', created_at) AS seen_at, bool_or(available = 0) AS is_out
    FROM listing_history
    WHERE available IS NOT NULL
    GROUP BY ALL
)
SELECT sku, org, arg_max(is_out, seen_at) AS sold_out, max(seen_at) AS last_seen_at, last_on_sale_at,
       min(seen_at) FILTER (last_on_sale_at IS NULL OR seen_at > last_on_sale_at) AS sold_out_since
FROM (SELECT *, max(seen_at) FILTER (NOT is_out) OVER (PARTITION BY sku, org) AS last_on_sale_at FROM instants)
GROUP BY sku, org, last_on_sale_at
