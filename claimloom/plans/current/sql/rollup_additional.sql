WITH remaining AS (
    SELECT r.*, b.category, b.event_date, b.outcome, b.decision_date, b.additional,
        b.benefit_amount AS own_amount, b.sum_insured AS own_insured
    FROM rollup_contributions r
    JOIN typed_benefits b ON r.benefit_id = b.benefit_id
), folded AS (
    SELECT * FROM remaining a
    WHERE additional AND list_contains((SELECT folded_outcomes FROM rule_settings), outcome) AND EXISTS (
        SELECT 1 FROM remaining c
        WHERE NOT c.additional AND c.case_number = a.case_number AND c.outcome = a.outcome
            AND c.category IS NOT DISTINCT FROM a.category AND c.event_date IS NOT DISTINCT FROM a.event_date
            AND c.decision_date IS NOT DISTINCT FROM a.decision_date
    )
)
SELECT c.benefit_id, a.benefit_id AS additional_id, c.case_number, c.outcome,
    (c.benefit_amount + coalesce(a.own_amount, 0))::DECIMAL(18, 2) AS benefit_amount,
    (c.sum_insured + coalesce(a.own_insured, 0))::DECIMAL(18, 2) AS sum_insured,
    (c.amount_paid + coalesce(a.own_paid, 0))::DECIMAL(18, 2) AS amount_paid
FROM remaining c
LEFT JOIN folded a
    ON c.additional <> a.additional AND c.case_number = a.case_number AND c.outcome = a.outcome
    AND c.category IS NOT DISTINCT FROM a.category AND c.event_date IS NOT DISTINCT FROM a.event_date
WHERE c.benefit_id NOT IN (SELECT benefit_id FROM folded)
