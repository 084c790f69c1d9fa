-- uses: spending, hits
WITH words AS (
    SELECT
        description, category AS matched_category, keyword AS matched_keyword,
        if(regexp_matches(keyword, '^\pL'), regexp_extract(left(text, start - 1), '\pL*$'), '')
        || keyword
        || if(
            regexp_matches(keyword, '\pL$'),
            regexp_extract(substr(text, start + length(keyword)), '^\pL*'),
            ''
        ) AS surrounding_word
    FROM hits
    WHERE place = 1
)
SELECT
    matched_category, matched_keyword, surrounding_word,
    count(*) AS expenses, sum(spend)::DOUBLE AS spend
FROM spending JOIN words USING (description)
WHERE surrounding_word <> matched_keyword
GROUP BY ALL
