-- uses: spending, hits
-- with: rules = rules_of_both_books
WITH books(book, rulebook) AS (VALUES ('current', 'keyword_rules'), ('draft', 'draft_rules')),
reviewed AS (
    SELECT description, spend, label
    FROM spending JOIN (
        SELECT row_id, first(category ORDER BY reviewed_at DESC, category) AS label
        FROM reviewed_labels WHERE category IS NOT NULL GROUP BY row_id
    ) USING (row_id)
), outcomes AS (
    SELECT book, label, spend, w.category AS given
    FROM reviewed r CROSS JOIN books
    LEFT JOIN (FROM hits WHERE place = 1) w ON w.description = r.description AND w.rulebook = book
), categories AS (
    SELECT category FROM keyword_rules UNION SELECT category FROM draft_rules
    UNION SELECT label FROM reviewed
)
SELECT
    rulebook, category,
    count(*) FILTER (label = category) AS reviewed,
    count(*) FILTER (given = category) AS matched,
    count(*) FILTER (label = category AND given = category) AS correct,
    correct / nullif(matched, 0) AS rule_precision,
    correct / nullif(count(*) FILTER (label = category), 0) AS rule_recall,
    coalesce(sum(spend) FILTER (given = category AND label <> category), 0)::DOUBLE AS wrong_spend
FROM books CROSS JOIN categories LEFT JOIN outcomes USING (book)
GROUP BY rulebook, category
