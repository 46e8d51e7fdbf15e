WITH paid AS (
    SELECT b.*, p.amount_paid FROM typed_benefits b JOIN benefit_paid_to_date p ON b.benefit_id = p.benefit_id
), offered AS (
    SELECT *, benefit_name LIKE 'Super%' AS first_kind
    FROM paid
    WHERE benefit_name LIKE 'Super Contribution%' OR benefit_name LIKE 'Additional Super Contribution%'
    QUALIFY row_no = min(row_no) OVER (PARTITION BY case_number, benefit_name LIKE 'Super%')
)
SELECT b.benefit_id, b.case_number,
    max(o.benefit_id) FILTER (first_kind) AS contribution_id,
    max(o.benefit_id) FILTER (NOT first_kind) AS additional_contribution_id,
    b.amount_paid AS own_paid,
    (b.benefit_amount + coalesce(sum(o.benefit_amount), 0))::DECIMAL(18, 2) AS benefit_amount,
    (coalesce(b.sum_insured, 0) + coalesce(sum(o.sum_insured), 0))::DECIMAL(18, 2) AS sum_insured,
    (b.amount_paid + coalesce(sum(o.amount_paid), 0))::DECIMAL(18, 2) AS amount_paid
FROM paid b
LEFT JOIN offered o
    ON b.case_number = o.case_number AND b.additional = o.additional
    AND b.category IS NOT DISTINCT FROM o.category AND b.event_date IS NOT DISTINCT FROM o.event_date
WHERE NOT b.contribution
GROUP BY b.benefit_id, b.case_number, b.benefit_amount, b.sum_insured, b.amount_paid
