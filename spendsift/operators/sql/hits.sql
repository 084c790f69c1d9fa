-- Every rule that hits each distinct description. Place 1 is the winner.
-- uses: typed_rows, rules
WITH texts AS (SELECT DISTINCT description, upper(description) AS text FROM typed_rows)
SELECT
    description, text, rules.*,
    instr(text, keyword) AS start,
    row_number() OVER (
        PARTITION BY rulebook, description
        ORDER BY priority, instr(text, keyword), length(keyword) DESC, category
    ) AS place
FROM texts JOIN rules ON contains(text, keyword)
