SELECT date_trunc('hour', timezone('UTC', ordered_at)) - to_hours(back) AS window_start, org, department,
       count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM order_line)
WHERE payment_mode = 'F' AND epoch_us(loaded_at) - epoch_us(ordered_at) <= 7200000000
GROUP BY ALL
