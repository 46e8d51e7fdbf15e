SELECT benefit_id, case_number, policy_number, claim_type,
    count(*) OVER (PARTITION BY policy_number, claim_type) AS benefit_count,
    first(benefit_id) OVER (PARTITION BY policy_number, claim_type ORDER BY row_no) AS first_benefit_id,
    benefit_count > 1 AS possible_duplicate
FROM typed_benefits
