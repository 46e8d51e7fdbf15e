SELECT s.*, coalesce(m.findings, 0)::BIGINT AS findings, m.top_message
FROM (
    SELECT scheme_number, count(*) AS claims, count(*) FILTER (claims_exceptions <> '') AS flagged,
        count(*) FILTER (claims_exceptions = '') / count(*) AS clean_share,
        coalesce(sum(amount_paid) FILTER (claims_exceptions <> ''), 0)::DECIMAL(18, 2) AS flagged_paid
    FROM checked_claims
    GROUP BY scheme_number
) s
LEFT JOIN (
    SELECT scheme_number, sum(cases) AS findings, first(message ORDER BY cases DESC, message) AS top_message
    FROM (SELECT scheme_number, message, count(*) AS cases FROM claim_messages GROUP BY ALL)
    GROUP BY scheme_number
) m ON s.scheme_number IS NOT DISTINCT FROM m.scheme_number
