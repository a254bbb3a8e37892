WITH slots AS (
    SELECT price_id, start_epoch, max(discount_pct) AS discount
    FROM promotion
    WHERE discount_pct IS NOT NULL AND lower(trim(reason, ' ')) = 'clearance'
    GROUP BY ALL
), steps AS (
    SELECT *, coalesce(start_epoch - lag(start_epoch) OVER in_order > 36 * 3600, true) AS opens,
           discount - lag(discount) OVER in_order AS step
    FROM slots
    WINDOW in_order AS (PARTITION BY price_id ORDER BY start_epoch)
), numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY price_id ORDER BY start_epoch) AS episode FROM steps
)
SELECT price_id, min(start_epoch) AS first_start, max(start_epoch) AS last_start, count(*) AS slots,
       arg_min(discount, start_epoch) AS first_discount, arg_max(discount, start_epoch) AS last_discount,
       count(*) FILTER (NOT opens AND step > 0) AS raises, count(*) FILTER (NOT opens AND step < 0) AS cuts
FROM numbered
GROUP BY price_id, episode
