-- uses: running_net_stock expiry_batches run_rates
WITH measured AS (
    SELECT s.*, b.days_left, r.run_rate,
           CASE WHEN s.org = 4 THEN s.available_qty ELSE s.quantity END / nullif(r.run_rate, 0) AS doi
    FROM running_net_stock s
    JOIN expiry_batches b USING (sku, warehouse_id, expire_epoch)
    LEFT JOIN run_rates r ON r.sku = s.sku AND r.org = s.org
)
SELECT sku, warehouse_id, expire_epoch, inventory_warehouse_id, booking_day, org, days_left, run_rate, doi,
       CASE WHEN coalesce(run_rate, 0) = 0 THEN 'N/A' WHEN doi > days_left THEN 'Y' ELSE 'N' END AS alert,
       CASE alert WHEN 'Y' THEN ceil((doi - days_left) * run_rate)::BIGINT
                  WHEN 'N/A' THEN running_total ELSE 0 END AS amount_to_clear
FROM measured
