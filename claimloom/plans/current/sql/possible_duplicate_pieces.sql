SELECT policy_number, claim_type, benefit_count, case_count,
    string_agg(case_number, ',' ORDER BY row_no) AS case_numbers, piece
FROM (
    SELECT *, count(*) OVER cover AS benefit_count, count(DISTINCT case_number) OVER cover AS case_count,
        (row_number() OVER (cover ORDER BY row_no) - 1) // 100000 + 1 AS piece
    FROM typed_benefits
    WINDOW cover AS (PARTITION BY policy_number, claim_type)
)
WHERE benefit_count > 1
GROUP BY policy_number, claim_type, benefit_count, case_count, piece
