WITH dated (table_name, day) AS (
    SELECT 'order_line', order_day FROM order_line
    UNION ALL SELECT 'listing_history', day FROM listing_history
    UNION ALL SELECT 'cost_history', day FROM cost_history
    UNION ALL SELECT 'promotion', timezone('UTC', to_timestamp(start_epoch))::DATE FROM promotion
    UNION ALL SELECT 'inbound_item', timezone('UTC', to_timestamp(received_epoch))::DATE FROM inbound_item
    UNION ALL SELECT 'forecast', week_start FROM forecast
), loads AS (
    SELECT table_name, day, count(*) AS size FROM dated GROUP BY ALL
), due AS (
    SELECT table_name, $today - if(table_name = 'forecast', (isodow($today) + 5) % 7, 1)::INTEGER AS due_day
    FROM unnest(['order_line', 'listing_history', 'cost_history', 'promotion', 'inbound_item', 'forecast'])
         AS names (table_name)
)
SELECT d.table_name, due_day, max(day) AS newest_day,
       coalesce(max(size) FILTER (day = due_day), 0) AS due_rows, median(size) FILTER (day < due_day) AS usual_rows,
       CASE WHEN due_rows = 0 THEN 'missing' WHEN due_rows * 2 < usual_rows THEN 'thin' ELSE 'fresh' END AS verdict
FROM due d
LEFT JOIN loads l ON l.table_name = d.table_name AND day BETWEEN due_day - 28 AND due_day
GROUP BY d.table_name, due_day
