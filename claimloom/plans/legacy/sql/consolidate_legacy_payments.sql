SELECT member_number, claim_type,
    CASE WHEN bool_and(gross_amount IS NOT NULL) THEN sum(gross_amount)::DECIMAL(18, 2) END AS amount_paid,
    CASE WHEN bool_and(start_date IS NOT NULL) THEN min(start_date) END AS first_paid,
    CASE WHEN bool_and(end_date IS NOT NULL) THEN max(end_date) END AS last_paid,
    first(processed_date ORDER BY row_no) AS processed_date,
    count(*) > 1 AS multiple_payments
FROM ledger_rows
GROUP BY member_number, claim_type
