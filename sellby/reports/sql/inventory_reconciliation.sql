WITH balances AS (
    SELECT sku, warehouse_id, sum(coalesce(quantity, 0))::BIGINT AS balance_qty FROM stock_balance GROUP BY ALL
)
SELECT sku, warehouse_id, available_qty, balance_qty, available_qty - balance_qty AS difference,
       CASE WHEN i.sku IS NULL THEN 'only_balance' WHEN b.sku IS NULL THEN 'only_inventory'
            WHEN difference IS NULL THEN 'unknown' WHEN difference = 0 THEN 'match'
            WHEN difference > 0 THEN 'oversold' ELSE 'hidden' END AS outcome
FROM inventory i
FULL JOIN balances b USING (sku, warehouse_id)
