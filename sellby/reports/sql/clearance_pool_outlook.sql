-- uses: batch_quantities
WITH runs AS (
    SELECT b.*, b.expire_epoch - 86400 * p.reminder_days AS reminder_epoch, unnest(range(30)) AS ahead
    FROM batch_quantities b
    JOIN product p USING (sku)
    JOIN warehouse_dim w USING (warehouse_id)
    WHERE w.is_active = 1 AND p.storage_class IN (1, 2, 3) AND p.category_id > 299 AND b.expire_epoch <> 0
)
SELECT $today + ahead::INTEGER AS run_date, warehouse_id, count(*) AS batches, count(DISTINCT sku) AS skus,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       count(*) FILTER (reminder_epoch > instant - 86400) AS entering,
       count(*) FILTER (cutoff_epoch <= instant + 86400) AS leaving
FROM (SELECT *, $now + 86400 * ahead AS instant FROM runs)
WHERE reminder_epoch <= instant AND instant < cutoff_epoch
GROUP BY ALL
