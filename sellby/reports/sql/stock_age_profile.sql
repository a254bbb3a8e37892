-- uses: batch_quantities
WITH banded AS (
    SELECT b.warehouse_id, p.storage_class, coalesce(b.quantity, 0) AS quantity,
           CASE WHEN expire_epoch = 0 OR cutoff_epoch IS NULL THEN 'undated'
                WHEN expire_epoch <= $now THEN 'expired'
                WHEN cutoff_epoch <= $now THEN 'unshippable'
                WHEN cutoff_epoch < $now + 3 * 86400 THEN '0-2'
                WHEN cutoff_epoch < $now + 8 * 86400 THEN '3-7'
                WHEN cutoff_epoch < $now + 31 * 86400 THEN '8-30'
                ELSE '31+' END AS band
    FROM batch_quantities b
    JOIN product p USING (sku)
)
SELECT warehouse_id, storage_class, count(*) AS batches,
       sum(if(band = 'undated', quantity, 0))::BIGINT AS undated_units,
       sum(if(band = 'expired', quantity, 0))::BIGINT AS expired_units,
       sum(if(band = 'unshippable', quantity, 0))::BIGINT AS unshippable_units,
       sum(if(band = '0-2', quantity, 0))::BIGINT AS units_0_2,
       sum(if(band = '3-7', quantity, 0))::BIGINT AS units_3_7,
       sum(if(band = '8-30', quantity, 0))::BIGINT AS units_8_30,
       sum(if(band = '31+', quantity, 0))::BIGINT AS units_31_plus
FROM banded
GROUP BY ALL
