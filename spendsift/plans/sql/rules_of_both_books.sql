-- The distinct rules in use and those of the draft.
-- uses: rules_of_draft
SELECT 'current' AS rulebook, priority, category, upper(keyword) AS keyword
FROM keyword_rules
WHERE keyword <> ''
UNION
SELECT * FROM rules_of_draft
