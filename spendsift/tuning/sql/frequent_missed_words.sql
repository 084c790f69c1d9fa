-- uses: missed_words
SELECT *
FROM (
    SELECT
        word,
        count(*) AS misses,
        (SELECT count(*) FROM labelled WHERE matched_category IS NULL) AS total_misses
    FROM missed_words
    GROUP BY word
)
WHERE 200 * misses >= total_misses
