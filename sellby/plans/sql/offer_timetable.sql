-- The slots of every mapped org on the seven days from the run date.
WITH org_days AS (
    SELECT org, $today + unnest(range(7))::INTEGER AS offer_date
    FROM (SELECT DISTINCT map_org AS org FROM warehouse_dim)
), slots (org, offer_date, slot, opens, closes, share, extra) AS (
    SELECT *, 'main',
           CASE WHEN org IN (1, 2, 4) THEN '12:00:00' WHEN org IN (10, 25) THEN '20:00:00' ELSE '19:00:00' END,
           if(org IN (1, 2, 4), '12:59:00', '23:59:00'), 0.3, 1
    FROM org_days
    WHERE NOT (org = 15 AND isodow(offer_date) IN (2, 5)
               OR org = 17 AND isodow(offer_date) IN (2, 4, 5, 6)
               OR org = 23 AND isodow(offer_date) IN (2, 5, 6, 7))
    UNION ALL
    SELECT *, 'evening', if(org = 1, '19:00:00', '20:00:00'), '23:59:00', 0.4, 0
    FROM org_days WHERE org IN (1, 2, 4, 25)
    UNION ALL
    SELECT *, 'afternoon', if(org = 25, '12:00:00', '13:00:00'), if(org = 1, '18:59:00', '19:59:00'), 0.2, 1
    FROM org_days WHERE org IN (1, 2, 4, 25)
    UNION ALL
    SELECT *, 'afternoon', '14:30:00', if(org = 10, '19:59:00', '18:59:00'), 0.3, 1
    FROM org_days WHERE org IN (7, 10, 15, 17, 23)
    UNION ALL
    SELECT *, 'overnight', '23:59:59', '10:59:59', 0.1, 1
    FROM org_days WHERE org IN (1, 2, 4, 25)
    UNION ALL
    SELECT *, 'overnight', '23:59:59', if(org IN (10, 15), '10:59:00', '13:29:00'), 0.3, 1
    FROM org_days WHERE org IN (7, 10, 15, 17, 23)
)
SELECT org, offer_date, slot, offer_date || ' ' || opens AS start_time,
       (offer_date + if(slot = 'overnight', 1, 0)) || ' ' || closes AS end_time, share::DOUBLE AS share, extra
FROM slots
