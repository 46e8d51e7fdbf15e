SELECT b.benefit_id, b.case_number, b.policy_number, b.external_claim, b.benefit_name, b.case_type,
    b.case_status, b.claim_type, b.open_status, b.status, b.outcome, b.closed_reason, b.closed_category,
    b.event_date, b.notified_date, b.decision_date, b.closed_date, b.benefit_end_date, b.benefit_period,
    b.waiting_period, b.waiting_units, b.benefit_amount, b.sum_insured, paid.amount_paid, paid.sheet_paid,
    paid.first_paid, paid.last_paid, paid.processed_date, lower(c.first_name) AS first_name,
    lower(c.last_name) AS last_name, day_first(c.birth_date) AS birth_date, c.gender, p.scheme_number,
    s.scheme_name, p.legacy_claim_number, day_first(p.joined_date) AS joined_date, d.cause
FROM typed_benefits b
JOIN benefit_paid_to_date paid ON b.benefit_id = paid.benefit_id
LEFT JOIN case_records c ON c.kind = 'claimant' AND b.case_number = c.case_number
LEFT JOIN case_records p ON p.kind = 'policy' AND b.case_number = p.case_number
LEFT JOIN latest_diagnosis d ON b.case_number = d.case_number
LEFT JOIN (
    SELECT scheme_number, first(scheme_name ORDER BY row_no) AS scheme_name
    FROM lookup_sheets
    WHERE sheet = 'scheme'
    GROUP BY scheme_number
) s ON p.scheme_number IS NOT DISTINCT FROM s.scheme_number
