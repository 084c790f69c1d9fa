-- The distinct rules of the draft rulebook.
SELECT DISTINCT 'draft' AS rulebook, priority, category, upper(keyword) AS keyword
FROM draft_rules
WHERE keyword <> ''
