-- uses: paid_daily_units
WITH ranked AS (
    SELECT *, row_number() OVER by_sales AS sales_rank, sum(units) OVER by_sales AS so_far,
           sum(units) OVER (PARTITION BY org) AS org_units
    FROM (SELECT org, sku, sum(units)::BIGINT AS units FROM paid_daily_units GROUP BY ALL)
    WHERE units > 0
    WINDOW by_sales AS (PARTITION BY org ORDER BY units DESC, sku)
)
SELECT org, sku, units, sales_rank, so_far::DOUBLE / org_units::DOUBLE AS cumulative_share,
       CASE WHEN 100 * (so_far - units) < 80 * org_units THEN 'A'
            WHEN 100 * (so_far - units) < 95 * org_units THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
