-- uses: batch_stock expiry_batches latest_receipt
WITH batches AS (
    SELECT sku, warehouse_id, expire_epoch, sum(quantity + allocated_qty)::BIGINT AS quantity,
           bool_or(location_type IN (3, 4)) AS sellable
    FROM stock_batch
    LEFT JOIN stock_balance USING (sku, warehouse_id, location_no)
    GROUP BY ALL
)
SELECT sku, warehouse_id, expire_epoch, b.quantity,
       floor((nullif(expire_epoch, 0) - 86400 * p.outbound_days - $now) / 86400)::BIGINT AS days_left, r.received_date,
       CASE WHEN check_shelf_life IS DISTINCT FROM 1 THEN 'shelf_life_unchecked'
            WHEN storage_class IS DISTINCT FROM 2 THEN 'other_storage_class'
            WHEN (category_id BETWEEN 1300 AND 1399) IS NOT TRUE THEN 'other_category'
            WHEN warehouse_id NOT IN (SELECT warehouse_id FROM warehouse_dim) THEN 'unknown_warehouse'
            WHEN sellable IS NOT TRUE THEN 'unsellable_location'
            WHEN NOT EXISTS (FROM batch_stock s WHERE s.sku = b.sku AND s.warehouse_id = b.warehouse_id
                                                  AND s.expire_epoch IS NOT DISTINCT FROM b.expire_epoch)
                THEN 'no_balance'
            WHEN days_left IS NULL THEN 'undated'
            WHEN expire_epoch <= $now OR expire_epoch - 86400 * p.outbound_days <= $now THEN 'unshippable'
            WHEN r.received_date IS NULL THEN 'no_receipt'
            ELSE 'recently_restocked' END AS reason
FROM batches b
ANTI JOIN expiry_batches USING (sku, warehouse_id, expire_epoch)
JOIN product p USING (sku)
LEFT JOIN latest_receipt r USING (sku, warehouse_id)
WHERE (b.quantity <= 0) IS NOT TRUE AND (p.storage_class = 2 OR p.storage_type = 'R')
