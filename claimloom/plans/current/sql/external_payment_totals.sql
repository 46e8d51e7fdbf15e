SELECT external_claim, sum(coalesce(amount, 0) + coalesce(tax, 0))::DECIMAL(18, 2) AS amount_paid,
    min(day_first(start_date)) AS first_paid, max(day_first(end_date)) AS last_paid,
    max(day_first(processed_date)) AS processed_date
FROM payment_lines l
WHERE source = 'external' AND status = 'PAID' AND external_claim IS NOT NULL
    AND day_first(l.processed_date) <= DATE '2019-09-30'
GROUP BY external_claim
