-- with reporting_period: SELECT DATE '2019-09-30' AS end_date
WITH claims AS (
    SELECT c.claim_type, c.amount_paid AS earlier,
        c.sheet_paid + coalesce(if(l.link_state = 'linked', l.amount_paid, NULL), 0) AS later
    FROM current_claims_job c
    LEFT JOIN external_payment_links l ON c.external_claim = l.external_claim
)
SELECT claim_type, ['lower', 'same', 'higher'][sign(later - earlier) + 2] AS change, count(*) AS claims,
    sum(earlier)::DECIMAL(18, 2) AS paid_before, sum(later)::DECIMAL(18, 2) AS paid_after
FROM claims
GROUP BY claim_type, change
