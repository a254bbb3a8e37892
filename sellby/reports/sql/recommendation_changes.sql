-- uses: previous_run_clearance_result clearance_result
WITH earlier AS (
    SELECT sku, warehouse_id, expire_epoch, max(discount) AS old_discount, max(qty_to_clear) AS old_qty
    FROM previous_run_clearance_result GROUP BY ALL
), later AS (
    SELECT sku, warehouse_id, expire_epoch, max(discount) AS new_discount, max(qty_to_clear) AS new_qty
    FROM clearance_result GROUP BY ALL
)
SELECT sku, warehouse_id, expire_epoch, old_discount, new_discount, old_qty, new_qty,
       CASE WHEN old_qty IS NULL THEN 'added' WHEN new_qty IS NULL THEN 'dropped'
            WHEN new_discount > old_discount THEN 'deeper' WHEN new_discount < old_discount THEN 'eased'
            ELSE 'same' END AS change
FROM earlier
FULL JOIN later USING (sku, warehouse_id, expire_epoch)
