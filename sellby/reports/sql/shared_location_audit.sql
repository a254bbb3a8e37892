WITH balances AS (
    SELECT sku, warehouse_id, location_no, sum(coalesce(quantity + allocated_qty, 0))::BIGINT AS balance_units
    FROM stock_balance
    GROUP BY ALL
)
SELECT sku, warehouse_id, location_no, balance_units, count(batch_id) AS batch_rows,
       count(DISTINCT expire_epoch) AS expiries, balance_units * (batch_rows - 1) AS miscounted_units
FROM balances
LEFT JOIN stock_batch USING (sku, warehouse_id, location_no)
GROUP BY sku, warehouse_id, location_no, balance_units
HAVING batch_rows <> 1
