-- uses: missed_words
WITH newest AS (
    SELECT row_id, first(category ORDER BY reviewed_at DESC, category) AS label
    FROM reviewed_labels
    WHERE category IS NOT NULL
    GROUP BY row_id
),
counts AS (
    SELECT word, label, count(*) AS n FROM missed_words JOIN newest USING (row_id) GROUP BY ALL
)
SELECT
    word AS keyword,
    first(label ORDER BY n DESC, label) AS category,
    sum(n)::BIGINT AS support,
    max(n) / sum(n) AS agreement,
    (SELECT count(*) FROM missed_words m WHERE m.word = c.word) AS misses_covered
FROM counts c
GROUP BY word
HAVING sum(n) >= 3 AND 5 * max(n) >= 4 * sum(n)
