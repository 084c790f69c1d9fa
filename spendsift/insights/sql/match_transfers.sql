-- uses: spending
SELECT
    e.row_id AS expense_row_id,
    r.row_id AS receipt_row_id,
    e.source_dir AS from_dir,
    r.source_dir AS to_dir,
    e.spend::DOUBLE AS moved,
    (r.posted_date - e.posted_date)::INT AS days_later
FROM spending e
JOIN signed_rows r
    ON r.inflow = e.spend
    AND regexp_extract(r.source_dir, '(?s)^.*/') = regexp_extract(e.source_dir, '(?s)^.*/')
WHERE contains(e.source_dir, '/') AND r.source_dir <> e.source_dir AND days_later BETWEEN 0 AND 3
QUALIFY row_number() OVER (PARTITION BY e.row_id ORDER BY r.posted_date, r.row_id) = 1
