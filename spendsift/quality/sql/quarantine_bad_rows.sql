-- uses: typed_rows
SELECT
    row_id, source_dir, source_file, source_row,
    if(is_blank, 'blank_row', concat_ws(
        ',',
        if(bad_money_cells > 0, 'bad_money', NULL),
        if(money_cells = 0, 'no_money', NULL),
        if(bad_date_cells > 0, 'bad_date', NULL),
        if(date_cells = 0, 'no_date', NULL),
        if(description_clean = '', 'empty_description', NULL)
    )) AS reasons
FROM typed_rows
WHERE reasons <> ''
