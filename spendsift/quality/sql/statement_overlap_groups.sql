-- uses: spending
WITH RECURSIVE twins AS (
    SELECT source_dir, a.source_file, b.source_file AS other, a.row_id
    FROM spending a
    JOIN spending b USING (source_dir, posted_date, description_clean, signed_amount)
    WHERE a.source_file <> b.source_file AND description_clean <> ''
),
links AS (SELECT DISTINCT source_dir, source_file, other FROM twins),
reach AS (
    SELECT source_dir, source_file, source_file AS member FROM links
    UNION
    SELECT r.source_dir, r.source_file, l.other
    FROM reach r JOIN links l ON l.source_dir = r.source_dir AND l.source_file = r.member
)
SELECT *
FROM (
    SELECT source_dir, source_file, min(member) AS group_file, count(*) AS group_size
    FROM reach GROUP BY ALL
)
JOIN (
    SELECT source_dir, source_file, count(DISTINCT row_id) AS shared_expenses
    FROM twins GROUP BY ALL
) USING (source_dir, source_file)
