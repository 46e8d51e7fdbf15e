SELECT row_no, whole_number_text(member_number) AS member_number, m.claim_type, gross_amount,
    day_first(processed_date) AS processed_date, day_first(start_date) AS start_date,
    day_first(end_date) AS end_date
FROM legacy_payments p
LEFT JOIN claim_type_map m ON p.payment_type IS NOT DISTINCT FROM m.raw_type
WHERE day_first(p.processed_date) < DATE '2019-06-07'
