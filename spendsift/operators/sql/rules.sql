-- The distinct keyword rules in use.
SELECT DISTINCT 'current' AS rulebook, priority, category, upper(keyword) AS keyword
FROM keyword_rules
WHERE keyword <> ''
