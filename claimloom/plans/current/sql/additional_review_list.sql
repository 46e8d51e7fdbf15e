SELECT r.benefit_id, r.additional_id, c.case_number, c.category, c.event_date, c.benefit_name,
    c.benefit_amount AS core_amount, a.benefit_amount AS additional_amount, r.benefit_amount AS total_amount,
    c.status, c.closed_reason, c.outcome, e.rollup_notes
FROM rollup_additional r
JOIN typed_benefits c ON r.benefit_id = c.benefit_id
JOIN typed_benefits a ON r.additional_id = a.benefit_id
JOIN rollup_exceptions e ON r.benefit_id = e.benefit_id
WHERE a.benefit_amount > 0
