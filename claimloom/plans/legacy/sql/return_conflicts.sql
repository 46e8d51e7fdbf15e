SELECT member_number, claim_type, field, count(DISTINCT stated) AS distinct_values, min(stated) AS lowest,
    max(stated) AS highest, string_agg(DISTINCT source, ',' ORDER BY source) AS sources
FROM (
    SELECT member_number, claim_type, source,
        unnest(['event_date', 'notified_date', 'decision_date', 'outcome']) AS field,
        unnest([event_date::VARCHAR, notified_date::VARCHAR, decision_date::VARCHAR, outcome]) AS stated
    FROM standardise_claim_returns
)
WHERE member_number IS NOT NULL AND claim_type IS NOT NULL AND stated IS NOT NULL
GROUP BY member_number, claim_type, field
HAVING count(DISTINCT stated) > 1
