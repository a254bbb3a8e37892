-- uses: paid_daily_units
WITH deliveries AS (
    SELECT sku, org, buyer_id, make_timestamp(received_epoch * 1000000)::DATE AS received_date,
           greatest(floor((expire_epoch - 86400 * outbound_days - received_epoch) / 86400), 0)::BIGINT AS selling_days,
           sum(quantity)::BIGINT AS received_units
    FROM inbound_item
    JOIN warehouse_dim USING (warehouse_id)
    JOIN product USING (sku)
    WHERE quantity > 0 AND expire_epoch <> 0 AND org IS NOT NULL AND outbound_days IS NOT NULL
      AND received_epoch <= $now
    GROUP BY ALL
), paced AS (
    SELECT d.*, greatest(coalesce(sum(s.units), 0), 0)::BIGINT AS units_14d
    FROM deliveries d
    LEFT JOIN paid_daily_units s ON s.sku = d.sku AND s.org = d.org
                                AND s.order_day BETWEEN d.received_date - 14 AND d.received_date - 1
    GROUP BY ALL
), marked AS (
    SELECT *, (received_date - 14 >= (SELECT min(order_day) FROM paid_daily_units)) IS TRUE AS pace_known
    FROM paced
)
SELECT p.* REPLACE (if(pace_known, units_14d, NULL) AS units_14d),
       if(pace_known, received_units - units_14d * selling_days // 14, NULL) AS excess_units,
       excess_units * if(avg_cost > cost, avg_cost, cost) AS excess_cost
FROM marked p
LEFT JOIN product_price USING (sku, org)
WHERE excess_units > 0 OR NOT pace_known
