SELECT coalesce(c.scheme_number, l.scheme_number) AS scheme_number,
    coalesce(c.scheme_name, l.scheme_name) AS scheme_name,
    l.member_number, k.benefit_id, NULL::VARCHAR AS legacy_claim_number, l.name,
    coalesce(l.gender, c.gender) AS gender, coalesce(c.birth_date, l.birth_date) AS birth_date, l.claim_type,
    coalesce(c.event_date, l.event_date) AS event_date,
    coalesce(l.notified_date, c.notified_date) AS notified_date,
    coalesce(l.notified_date, c.notified_date) AS reported_date,
    coalesce(l.decision_date, c.decision_date) AS decision_date,
    coalesce(c.waiting_period, l.waiting_period) AS waiting_period,
    coalesce(c.waiting_units, 'Days') AS waiting_units,
    coalesce(c.benefit_amount::DOUBLE, l.sum_insured) AS benefit_amount,
    CASE coalesce(c.outcome, l.outcome)
        WHEN 'Admitted' THEN 'Admit'
        WHEN 'Declined' THEN 'Decline'
        WHEN 'Withdrawn' THEN 'Withdraw'
        WHEN 'Open' THEN 'Needs Investigation'
        WHEN 'Contradictory Outcome' THEN 'Needs Investigation'
        ELSE coalesce(c.outcome, l.outcome)
    END AS outcome,
    coalesce(c.closed_reason, l.closed_reason) AS closed_reason,
    list_max([c.closed_date, l.finalised_date]) AS closed_date, coalesce(c.cause, l.cause) AS cause,
    l.benefit_period, l.benefit_end_date, l.joined_date,
    (coalesce(l.amount_paid, 0) + coalesce(c.amount_paid, 0))::DECIMAL(18, 2) AS amount_paid,
    list_min([l.first_paid, c.first_paid]) AS first_paid, list_max([l.last_paid, c.last_paid]) AS last_paid,
    l.processed_date, DATE '2019-12-16' AS run_date, '' AS rollup_notes
FROM handed_over_legacy_claims l
LEFT JOIN clean_claim_links k
    ON l.member_number IS NOT DISTINCT FROM k.member_number AND l.claim_type IS NOT DISTINCT FROM k.claim_type
LEFT JOIN handed_over_current_claims c ON k.benefit_id IS NOT DISTINCT FROM c.benefit_id
