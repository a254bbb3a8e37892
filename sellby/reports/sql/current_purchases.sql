SELECT *
FROM (FROM order_line QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) = 1)
WHERE payment_mode = 'F' AND quantity > 0
