SELECT b.row_no, b.benefit_id, case_number, policy_number, external_claim, b.benefit_name, category, case_type,
    case_status, t.claim_type, t.additional,
    coalesce(b.benefit_name LIKE '%Super Contribution%', false) AS contribution,
    o.open_status, o.status, o.outcome, o.closed_reason, o.closed_category, o.decision_date,
    day_first(event_date) AS event_date, day_first(notified_date) AS notified_date,
    day_first(closed_date) AS closed_date, day_first(benefit_end_date) AS benefit_end_date,
    benefit_period, waiting_period, waiting_units, coalesce(benefit_amount, 0) AS benefit_amount, sum_insured
FROM benefits b
JOIN benefit_claim_types t ON b.benefit_id = t.benefit_id
JOIN benefit_outcomes o ON b.benefit_id = o.benefit_id
