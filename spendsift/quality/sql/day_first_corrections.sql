-- uses: spending, day_first_sources
SELECT
    row_id, source_dir, source_file, posted_date,
    try_strptime(replace(posted_date_text, '-', '/'), '%d/%m/%Y')::DATE AS corrected_date,
    signed_amount::DOUBLE AS signed_amount
FROM spending JOIN day_first_sources USING (source_dir, source_file)
WHERE date_order = 'day_first' AND corrected_date <> posted_date
