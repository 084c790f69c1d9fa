-- Every distinct valid money cell with its value.
-- uses: trimmed_cells
WITH cells AS (SELECT DISTINCT unnest([debit, credit, amount]) AS cell FROM trimmed_cells),
numbers AS (
    SELECT
        cell,
        regexp_replace(
            regexp_replace(translate(cell, '$,', ''), '(?s)^\((.*)\)$', '-\1'),
            '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g'
        ) AS number
    FROM cells
)
SELECT cell, TRY_CAST(number AS DECIMAL(18, 4)) AS value
FROM numbers
WHERE regexp_full_match(number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
