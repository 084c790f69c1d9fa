-- uses: labelled, merchant_summary, group_detail_tables, group_category_summaries
-- uses: source_totals, monthly_group_totals, rule_matches, rule_misses, rule_summary
WITH sums AS (
    SELECT
        coalesce(sum(signed_amount), 0)::DOUBLE AS everything,
        coalesce(sum(signed_amount) FILTER (month IS NOT NULL), 0)::DOUBLE AS dated
    FROM labelled
)
SELECT
    'merchant_summary' AS report,
    count(*) AS records,
    (SELECT everything FROM sums) AS total_amount
FROM merchant_summary
UNION ALL
SELECT 'group_detail_tables', count(*), (SELECT everything FROM sums) FROM group_detail_tables
UNION ALL
SELECT 'group_category_summaries', count(*), (SELECT everything FROM sums)
FROM group_category_summaries
UNION ALL
SELECT 'source_totals', count(*), (SELECT everything FROM sums) FROM source_totals
UNION ALL
SELECT 'monthly_group_totals', count(*), (SELECT dated FROM sums) FROM monthly_group_totals
UNION ALL
SELECT 'rule_matches', count(*), NULL FROM rule_matches
UNION ALL
SELECT 'rule_misses', count(*), NULL FROM rule_misses
UNION ALL
SELECT 'rule_summary', count(*), NULL FROM rule_summary
