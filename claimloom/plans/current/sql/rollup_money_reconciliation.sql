WITH sides AS (
    SELECT case_number, true AS earlier, p.amount_paid, b.benefit_amount
    FROM typed_benefits b
    JOIN benefit_paid_to_date p ON b.benefit_id = p.benefit_id
    UNION ALL
    SELECT case_number, false, amount_paid, benefit_amount FROM rollup_additional
)
SELECT case_number, count(*) FILTER (earlier) AS rows_before, count(*) FILTER (NOT earlier) AS rows_after,
    sum(if(earlier, amount_paid, 0))::DECIMAL(18, 2) AS paid_before,
    sum(if(earlier, 0, amount_paid))::DECIMAL(18, 2) AS paid_after,
    sum(if(earlier, benefit_amount, 0))::DECIMAL(18, 2) AS amount_before,
    sum(if(earlier, 0, benefit_amount))::DECIMAL(18, 2) AS amount_after
FROM sides
GROUP BY case_number
HAVING paid_before <> paid_after OR amount_before <> amount_after
