-- with reporting_period: SELECT DATE '2019-10-16' AS end_date
WITH own AS (
    SELECT b.benefit_id, b.benefit_amount AS amount, b.sum_insured AS insured, p.amount_paid AS paid
    FROM typed_benefits b
    JOIN benefit_paid_to_date p ON b.benefit_id = p.benefit_id
), contributed AS (
    SELECT taker, sum(amount) AS amount, sum(insured) AS insured, sum(paid) AS paid
    FROM (
        SELECT benefit_id AS taker, unnest([contribution_id, additional_contribution_id]) AS taken
        FROM rollup_contributions
    )
    JOIN own ON taken = benefit_id
    GROUP BY taker
)
SELECT DISTINCT c.benefit_id, c.additional_id, c.case_number, c.outcome, f.possible_duplicate, c.rollup_notes,
    o.amount::DECIMAL(18, 2) AS own_amount, coalesce(t.amount, 0)::DECIMAL(18, 2) AS contribution_amount,
    coalesce(a.amount, 0)::DECIMAL(18, 2) AS additional_amount, c.benefit_amount,
    o.insured AS own_insured, coalesce(t.insured, 0)::DECIMAL(18, 2) AS contribution_insured,
    coalesce(a.insured, 0)::DECIMAL(18, 2) AS additional_insured, c.sum_insured,
    o.paid AS own_paid, coalesce(t.paid, 0)::DECIMAL(18, 2) AS contribution_paid,
    coalesce(a.paid, 0)::DECIMAL(18, 2) AS additional_paid, c.amount_paid
FROM current_claims_job c
JOIN duplicate_benefit_flags f ON c.benefit_id = f.benefit_id
JOIN own o ON c.benefit_id = o.benefit_id
LEFT JOIN contributed t ON c.benefit_id = t.taker
LEFT JOIN own a ON c.additional_id = a.benefit_id
