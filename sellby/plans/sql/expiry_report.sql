-- uses: expiry_discounts expiry_alerts running_net_stock expiry_batches sku_master
SELECT a.alert, a.amount_to_clear, d.discount, a.doi, b.days_left, b.last_ship_date, s.running_total,
       s.booking, s.org, m.warehouse, s.physical_warehouse, b.sku, m.name, m.name_en, m.department,
       m.category, m.sub_category, m.status, m.tier, b.quantity, a.run_rate, b.shelf_life, b.receiving_days,
       b.outbound_days, b.received_date, m.owner, m.cost, m.base_price, m.avg_cost, d.gross_margin,
       m.available_qty
FROM expiry_discounts d
JOIN expiry_alerts a USING (sku, warehouse_id, expire_epoch)
JOIN running_net_stock s USING (sku, warehouse_id, expire_epoch)
JOIN expiry_batches b USING (sku, warehouse_id, expire_epoch)
JOIN product p USING (sku)
LEFT JOIN sku_master m ON m.sku = d.sku AND m.warehouse_id = d.inventory_warehouse_id
WHERE a.inventory_warehouse_id IS NOT DISTINCT FROM d.inventory_warehouse_id
  AND s.inventory_warehouse_id IS NOT DISTINCT FROM d.inventory_warehouse_id
  AND a.booking_day IS NOT DISTINCT FROM d.booking_day
  AND s.booking_day IS NOT DISTINCT FROM d.booking_day
  AND d.discount > 0 AND p.exempt_from IS DISTINCT FROM 'expiry'
