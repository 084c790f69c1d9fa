-- uses: large_rulebook_usage
-- with: rules = rules_of_draft
SELECT
    r.priority, r.category, r.keyword,
    s.priority AS by_priority, s.category AS by_category, s.keyword AS by_keyword,
    r.hits AS expenses_lost
FROM large_rulebook_usage r
JOIN rules s ON s.priority < r.priority AND contains(r.keyword, s.keyword)
QUALIFY 1 = row_number() OVER (
    PARTITION BY r.priority, r.category, r.keyword
    ORDER BY s.priority, instr(r.keyword, s.keyword), length(s.keyword) DESC, s.category
)
