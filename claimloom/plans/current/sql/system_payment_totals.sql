SELECT benefit_id, count(*) AS lines,
    CASE WHEN bool_and(amount IS NOT NULL) THEN sum(amount)::DECIMAL(18, 2) END AS amount_paid,
    min(start_date) AS first_paid, max(end_date) AS last_paid, max(processed_date) AS processed_date
FROM counted_system_lines
GROUP BY benefit_id
