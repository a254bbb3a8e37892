SELECT *
FROM (VALUES ('BA', 1, 1), ('LA', 2, 2), ('WA', 4, 4), ('NY', 7, 7), ('MA', 7, 12), ('TX', 10, 10),
             ('IL', 15, 15), ('FL', 23, 23)) AS regions (region, source_org, target_org)
