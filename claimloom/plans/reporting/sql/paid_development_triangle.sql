WITH payments AS (
    SELECT p.claim_type, c.event_year, year(p.processed_date) - c.event_year AS development,
        coalesce(p.gross_amount, 0) AS amount
    FROM ledger_rows p
    JOIN (
        SELECT member_number, claim_type, year(min(event_date))::INTEGER AS event_year
        FROM merge_legacy_claims
        GROUP BY member_number, claim_type
    ) c ON p.member_number = c.member_number AND p.claim_type = c.claim_type
    WHERE c.event_year >= 1990 AND c.event_year <= year(p.processed_date)
)
SELECT claim_type, event_year, step::INTEGER AS development,
    sum(if(p.development = step, amount, 0))::DECIMAL(18, 2) AS paid,
    sum(if(p.development <= step, amount, 0))::DECIMAL(18, 2) AS cumulative_paid
FROM (SELECT *, unnest(generate_series(0, 2019 - event_year)) AS step FROM payments) p
GROUP BY claim_type, event_year, step
