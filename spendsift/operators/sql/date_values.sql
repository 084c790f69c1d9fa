-- Every distinct valid date cell with its value.
-- uses: trimmed_cells
WITH cells AS (
    SELECT DISTINCT unnest([transaction_date, posted_date, entry_date]) AS cell FROM trimmed_cells
),
dates AS (
    SELECT
        cell,
        CASE
            WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                THEN try_strptime(cell[:10], '%Y-%m-%d')
            WHEN regexp_full_match(cell, '\d\d?/\d\d?/\d{4}|\d\d?-\d\d?-\d{4}')
                THEN coalesce(
                    try_strptime(replace(cell, '-', '/'), '%m/%d/%Y'),
                    try_strptime(replace(cell, '-', '/'), '%d/%m/%Y')
                )
            WHEN regexp_full_match(cell, '[A-Za-z]{3} \d\d?, \d{4}')
                THEN try_strptime(cell, '%b %d, %Y')
            WHEN regexp_full_match(cell, '\d\d? [A-Za-z]{3} \d{4}')
                THEN try_strptime(cell, '%d %b %Y')
        END::DATE AS value
    FROM cells
)
SELECT * FROM dates WHERE year(value) BETWEEN 1678 AND 2261
