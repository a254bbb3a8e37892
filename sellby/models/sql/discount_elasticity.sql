-- uses: paid_daily_units
WITH days AS (
    SELECT price_id, sku, org, catalogue_num, $today - unnest(range(1, 36))::INTEGER AS order_day
    FROM product_price JOIN product USING (sku)
    WHERE catalogue_num IS NOT NULL
), observed AS (
    SELECT price_id, catalogue_num, ln(1 + coalesce(purchased_units, 0)) AS y,
           coalesce((SELECT max(discount_pct) / 100 FROM promotion o
                     WHERE o.price_id = d.price_id AND o.start_epoch <= epoch(d.order_day) + 84600
                       AND epoch(d.order_day) + 84600 < o.end_epoch), 0) AS x
    FROM days d
    LEFT JOIN paid_daily_units USING (sku, org, order_day)
), centred AS (
    SELECT *, if(min(x) OVER listing = max(x) OVER listing, 0, x - avg(x) OVER listing) AS dx,
           y - avg(y) OVER listing AS dy
    FROM observed
    WINDOW listing AS (PARTITION BY price_id)
)
SELECT catalogue_num, count(DISTINCT price_id) AS listings, count(*) FILTER (x > 0) AS discounted_days,
       sum(dx * dy) / nullif(sum(dx * dx), 0) AS slope
FROM centred
GROUP BY ALL
