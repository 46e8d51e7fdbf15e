SELECT b.benefit_id, coalesce(s.amount_paid, 0)::DECIMAL(18, 2) AS system_paid,
    coalesce(t.amount_paid, 0)::DECIMAL(18, 2) AS sheet_paid,
    (coalesce(s.amount_paid, 0) + coalesce(t.amount_paid, 0))::DECIMAL(18, 2) AS amount_paid,
    list_min([s.first_paid, t.first_paid]) AS first_paid, list_max([s.last_paid, t.last_paid]) AS last_paid,
    s.processed_date
FROM benefits b
LEFT JOIN system_payment_totals s ON b.benefit_id = s.benefit_id
LEFT JOIN (
    SELECT benefit_id, sum(amount_paid) AS amount_paid, min(first_paid) AS first_paid, max(last_paid) AS last_paid
    FROM sheet_payment_totals
    GROUP BY benefit_id
) t ON b.benefit_id = t.benefit_id
WHERE b.business_type = 'Group'
