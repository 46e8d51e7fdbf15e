SELECT policy_number, claim_type, count(*) AS benefit_count, count(DISTINCT case_number) AS case_count,
    string_agg(case_number, ',' ORDER BY row_no) AS case_numbers
FROM typed_benefits
GROUP BY policy_number, claim_type
HAVING count(*) > 1
