WITH received AS (
    SELECT warehouse_id, quantity, make_timestamp(received_epoch * 1000000)::DATE AS day,
           floor((expire_epoch - received_epoch) / 86400) AS life, life < receiving_days AS is_short
    FROM inbound_item
    JOIN product USING (sku)
    WHERE received_epoch IS NOT NULL AND expire_epoch <> 0 AND receiving_days IS NOT NULL
)
SELECT warehouse_id, day - ((isodow(day) + 5) % 7)::INTEGER AS week_start, count(*) AS lines,
       count(*) FILTER (is_short) AS short_lines,
       coalesce(sum(quantity) FILTER (is_short), 0)::BIGINT AS short_units, median(life) AS median_life
FROM received
GROUP BY ALL
