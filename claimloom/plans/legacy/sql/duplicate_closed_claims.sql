SELECT member_number, claim_type, count(*) AS copies, count(DISTINCT row_no) AS source_rows,
    min(row_no) AS first_row, max(row_no) AS last_row,
    coalesce(sum(amount_paid) FILTER (copy_no = 1), 0)::DECIMAL(18, 2) AS amount_paid
FROM (SELECT *, row_number() OVER (PARTITION BY row_no, claim_type) AS copy_no FROM finalised_claim_rows)
GROUP BY member_number, claim_type
HAVING count(*) > 1
