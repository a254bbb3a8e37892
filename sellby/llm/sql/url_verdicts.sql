WITH rules (verdict, domain, beginning) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), parsed AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(best.verdict, 'allow') AS verdict
FROM parsed
LEFT JOIN LATERAL (
    SELECT domain || beginning AS rule, verdict
    FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, beginning)
    ORDER BY length(rule) DESC
    LIMIT 1
) best ON true
