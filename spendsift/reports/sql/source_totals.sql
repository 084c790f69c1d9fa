-- uses: spending
SELECT
    row_number() OVER (ORDER BY source_dir, count(*) DESC, source_file) AS line_no,
    source_dir, source_file, count(*) AS "rows", sum(signed_amount)::DOUBLE AS total_amount
FROM spending
GROUP BY source_dir, source_file
