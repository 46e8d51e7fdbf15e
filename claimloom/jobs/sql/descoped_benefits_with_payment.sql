SELECT case_number, b.benefit_id, benefit_name, p.amount_paid, status, closed_reason
FROM benefits b
JOIN benefit_paid_to_date p ON b.benefit_id = p.benefit_id
WHERE p.amount_paid > 0
    AND list_contains((SELECT descoped_reasons FROM rule_settings), closed_reason)
