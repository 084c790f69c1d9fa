-- uses: labelled
SELECT
    coalesce(strftime(coalesce(posted_date, transaction_date, entry_date), '%Y-%m'), 'undated')
        AS month,
    category_group,
    count(*) AS expenses,
    count(coalesce(transaction_date, entry_date)) FILTER (posted_date IS NULL) AS fallback_expenses,
    sum(signed_amount)::DOUBLE AS total_amount
FROM labelled
GROUP BY 1, 2
