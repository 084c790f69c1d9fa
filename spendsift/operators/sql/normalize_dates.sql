-- uses: typed_rows
SELECT row_id, transaction_date, posted_date, entry_date, bad_date_cells::INT AS bad_cells
FROM typed_rows
