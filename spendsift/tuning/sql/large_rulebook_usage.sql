-- uses: spending, hits
-- with: rules = rules_of_draft
SELECT
    priority, category, keyword,
    count(spend) AS hits,
    count(spend) FILTER (place = 1) AS wins,
    sum(if(place = 1, spend, 0))::DOUBLE AS won_spend
FROM rules
LEFT JOIN (FROM hits JOIN spending USING (description)) USING (priority, category, keyword)
GROUP BY priority, category, keyword
