SELECT row_no, benefit_id, amount, has_header, header_status, has_benefit, business_type,
    day_first(start_text) AS start_date, day_first(end_text) AS end_date,
    day_first(processed_text) AS processed_date
FROM (
    SELECT l.row_no, l.benefit_id, l.amount, h.payment_name IS NOT NULL AS has_header,
        h.status AS header_status, b.benefit_id IS NOT NULL AS has_benefit, b.business_type,
        coalesce(l.start_date, h.from_date) AS start_text, coalesce(l.end_date, h.to_date) AS end_text,
        coalesce(l.processed_date, h.processed_date, b.decision_date, b.notified_date) AS processed_text
    FROM payment_lines l
    LEFT JOIN payment_headers h ON l.payment_name = h.payment_name
    LEFT JOIN benefits b ON l.benefit_id = b.benefit_id
    WHERE l.source = 'system'
)
