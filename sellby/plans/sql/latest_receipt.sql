SELECT sku, warehouse_id, rec_id, quantity, make_timestamp(received_epoch * 1000000)::DATE AS received_date
FROM inbound_item
QUALIFY row_number() OVER (PARTITION BY sku, warehouse_id ORDER BY rec_id DESC) = 1
