SELECT c.* REPLACE (
    coalesce(r2.event_date, r1.event_date, d.event_date, c.event_date) AS event_date,
    coalesce(r2.notified_date, r1.notified_date, d.notified_date, c.notified_date) AS notified_date,
    coalesce(r2.decision_date, r1.decision_date, d.decision_date, c.decision_date) AS decision_date,
    coalesce(r1.sum_insured::DOUBLE, d.sum_insured::DOUBLE, c.sum_insured) AS sum_insured,
    coalesce(r2.outcome, r1.outcome, d.outcome, c.outcome) AS outcome,
    list_max([r2.amount_paid, r1.amount_paid, c.amount_paid]) AS amount_paid
)
FROM classify_legacy_claims c
LEFT JOIN standardise_claim_returns d ON d.source = 'database'
    AND c.member_number IS NOT DISTINCT FROM d.member_number AND c.claim_type IS NOT DISTINCT FROM d.claim_type
LEFT JOIN standardise_claim_returns r1 ON r1.source = 'regulator1'
    AND c.member_number IS NOT DISTINCT FROM r1.member_number AND c.claim_type IS NOT DISTINCT FROM r1.claim_type
LEFT JOIN standardise_claim_returns r2 ON r2.source = 'regulator2'
    AND c.member_number IS NOT DISTINCT FROM r2.member_number AND c.claim_type IS NOT DISTINCT FROM r2.claim_type
