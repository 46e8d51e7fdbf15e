WITH hosted AS (
    SELECT b.*, coalesce((
        SELECT first(h.benefit_id ORDER BY h.row_no) FROM typed_benefits h
        WHERE b.contribution AND NOT h.contribution AND h.case_number = b.case_number AND h.additional = b.additional
            AND h.category IS NOT DISTINCT FROM b.category AND h.event_date IS NOT DISTINCT FROM b.event_date
    ), b.benefit_id) AS host_id, coalesce((
        SELECT first(c.benefit_id ORDER BY c.row_no) FROM typed_benefits c
        WHERE b.additional AND NOT b.contribution AND b.outcome IN ('Admit', 'Decline', 'Withdraw')
            AND NOT c.additional AND NOT c.contribution AND c.case_number = b.case_number AND c.outcome = b.outcome
            AND c.category IS NOT DISTINCT FROM b.category AND c.event_date IS NOT DISTINCT FROM b.event_date
            AND c.decision_date IS NOT DISTINCT FROM b.decision_date
    ), b.benefit_id) AS core_id
    FROM typed_benefits b
)
SELECT host.core_id AS benefit_id, b.case_number, count(*) AS benefits,
    sum(b.benefit_amount)::DECIMAL(18, 2) AS benefit_amount,
    sum(coalesce(b.sum_insured, 0))::DECIMAL(18, 2) AS sum_insured, sum(p.amount_paid)::DECIMAL(18, 2) AS amount_paid
FROM hosted b
JOIN hosted host ON b.host_id = host.benefit_id
JOIN benefit_paid_to_date p ON b.benefit_id = p.benefit_id
GROUP BY host.core_id, b.case_number
