-- uses: typed_rows, hits
SELECT
    (loaded_at AT TIME ZONE 'UTC')::DATE AS load_date,
    count(*) AS rows_read,
    count(DISTINCT (source_dir, source_file)) AS sources,
    count(*) FILTER (bad_money_cells > 0) AS bad_money_rows,
    count(*) FILTER (bad_date_cells > 0) AS bad_date_rows,
    count(keyword) AS matched_rows,
    count(keyword) / count(*) AS matched_share
FROM typed_rows LEFT JOIN (FROM hits WHERE place = 1) USING (description)
GROUP BY load_date
