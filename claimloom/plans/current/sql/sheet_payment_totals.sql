SELECT sheet_name, benefit_id, sum(coalesce(amount, 0))::DECIMAL(18, 2) AS amount_paid,
    min(sheet_date(start_date)) AS first_paid, max(sheet_date(end_date)) AS last_paid
FROM payment_lines
WHERE source = 'sheet'
GROUP BY sheet_name, benefit_id
