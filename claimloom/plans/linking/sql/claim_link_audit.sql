SELECT k.member_number, k.claim_type, k.benefit_id, k.copies,
    EXISTS (
        SELECT 1 FROM clean_open_claims o WHERE o.member_number = k.member_number AND o.claim_type = k.claim_type
    ) AS claim_open,
    EXISTS (
        SELECT 1 FROM benefits b WHERE b.benefit_id = k.benefit_id AND b.business_type = 'Group'
    ) AS benefit_found,
    c.benefits_of_claim, c.claims_of_benefit
FROM (SELECT member_number, claim_type, benefit_id, count(*) AS copies FROM clean_claim_links GROUP BY ALL) k
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY member_number, claim_type) AS benefits_of_claim,
        count(*) OVER (PARTITION BY benefit_id) AS claims_of_benefit
    FROM complete_claim_links
) c ON k.member_number = c.member_number AND k.claim_type = c.claim_type AND k.benefit_id = c.benefit_id
