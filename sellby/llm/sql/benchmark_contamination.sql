WITH texts AS MATERIALIZED (
    SELECT *, row_number() OVER () AS text_no,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT doc_id AS id, text, false AS is_item FROM documents
          UNION ALL
          SELECT item_id, text, true FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[n + 1:n + 10], ' ') FOR n IN range(greatest(len(words) - 9, 1))]) AS phrase
    FROM texts
    WHERE is_item AND len(words) > 0
), runs AS (
    SELECT text_no, size, unnest(range(len(words) - size + 1)) AS start,
           unnest([array_to_string(words[n + 1:n + size], ' ') FOR n IN range(len(words) - size + 1)]) AS phrase
    FROM texts, (SELECT DISTINCT size FROM windows)
    WHERE NOT is_item
), hits AS (
    SELECT text_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS item_ids
    FROM (SELECT text_no, item_id, unnest(range(start, start + size)) AS place
          FROM runs JOIN windows USING (phrase, size))
    GROUP BY text_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(h.n_hit, 0) AS n_hit, coalesce(h.n_items, 0) AS n_items,
       sha256(coalesce(item_ids, '')) AS items_sha256, h.n_hit IS NOT NULL AS contaminated
FROM texts
LEFT JOIN hits h USING (text_no)
WHERE NOT is_item
