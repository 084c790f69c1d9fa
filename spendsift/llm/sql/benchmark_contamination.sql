WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM split WHERE kind = 'item' AND len(words) > 0
), numbered AS (
    SELECT kind, id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), onward AS (
    SELECT kind, id, place, list(word) OVER (
        PARTITION BY kind, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM numbered
), windows AS (
    SELECT id AS item_id, array_to_string(words, ' ') AS phrase
    FROM onward WHERE kind = 'item' AND (len(words) = 10 OR place = 0)
), phrases AS (
    SELECT id, place, n, array_to_string(words[:n], ' ') AS phrase
    FROM onward JOIN lengths ON n <= len(words) WHERE kind = 'document'
), hits AS (
    SELECT id, item_id, unnest(range(place, place + n)) AS place
    FROM phrases JOIN windows USING (phrase)
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS items
    FROM hits GROUP BY id
), spans AS (
    SELECT id, count(DISTINCT place) AS n_spans
    FROM hits ANTI JOIN (SELECT id, place + 1 AS place FROM hits) USING (id, place) GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    found.n_hit IS NOT NULL AS contaminated, coalesce(n_spans, 0) AS n_spans
FROM split LEFT JOIN found USING (id) LEFT JOIN spans USING (id)
WHERE kind = 'document'
