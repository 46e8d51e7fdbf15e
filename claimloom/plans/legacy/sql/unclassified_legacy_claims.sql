SELECT claim_type, decision, closed_reason,
    CASE
        WHEN closed_reason = 'Set up in error' THEN 'set_up_in_error'
        WHEN claim_type IS NULL THEN 'no_type'
        ELSE 'no_outcome'
    END AS reason,
    count(*) AS claims, sum(coalesce(amount_paid, 0))::DECIMAL(18, 2) AS amount_paid
FROM mapped_legacy_claims
WHERE outcome IS NULL
GROUP BY claim_type, decision, closed_reason
