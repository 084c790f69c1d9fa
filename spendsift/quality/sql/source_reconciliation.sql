-- uses: signed_rows
WITH classed AS (
    SELECT
        *,
        CASE
            WHEN signed_amount < 0 THEN 'expense'
            WHEN is_blank THEN 'blank'
            WHEN money_cells = 0 THEN 'no_money'
            WHEN bad_money_cells > 0 THEN 'bad_money'
            ELSE 'other'
        END AS kind
    FROM signed_rows
)
SELECT
    source_dir, source_file, sign_mode,
    count(*) AS rows_read,
    count(*) FILTER (kind = 'expense') AS expenses,
    count(*) FILTER (kind = 'blank') AS blank_rows,
    count(*) FILTER (kind = 'no_money') AS no_money_rows,
    count(*) FILTER (kind = 'bad_money') AS bad_money_rows,
    count(*) FILTER (kind = 'other') AS other_rows,
    sum(if(kind = 'expense', -signed_amount, 0))::DOUBLE AS spend,
    sum(if(kind = 'expense' AND posted_date IS NULL, -signed_amount, 0))::DOUBLE AS undated_spend
FROM classed
GROUP BY source_dir, source_file, sign_mode
