-- Each miss once for every distinct word of four letters or more in its merchant.
-- uses: labelled
SELECT DISTINCT *
FROM (
    SELECT row_id, unnest(string_split(merchant, ' ')) AS word
    FROM labelled
    WHERE matched_category IS NULL
)
WHERE length(word) >= 4
