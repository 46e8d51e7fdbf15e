SELECT d.* REPLACE (r.benefit_amount AS benefit_amount, r.sum_insured AS sum_insured, r.amount_paid AS amount_paid),
    r.additional_id, e.rollup_notes, DATE '2019-12-16' AS run_date
FROM derive_benefits d
JOIN rollup_additional r ON d.benefit_id = r.benefit_id
JOIN rollup_exceptions e ON d.benefit_id = e.benefit_id
LEFT JOIN derive_benefits additional_copy ON r.additional_id = additional_copy.benefit_id
WHERE d.case_type = 'Claim' AND d.case_status <> 'Incomplete'
    AND d.notified_date <= (SELECT end_date FROM reporting_period)
