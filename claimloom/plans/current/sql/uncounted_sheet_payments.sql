SELECT b.benefit_id, count(*) AS lines, sum(coalesce(amount, 0))::DECIMAL(18, 2) AS amount, b.case_number
FROM payment_lines l
JOIN benefits b ON b.benefit_id = without_white_space(l.benefit_id)
WHERE l.source = 'sheet' AND b.business_type = 'Group' AND l.benefit_id <> b.benefit_id
GROUP BY b.benefit_id, b.case_number
