SELECT DISTINCT * FROM clean_claim_links
WHERE member_number IS NOT NULL AND claim_type IS NOT NULL AND benefit_id IS NOT NULL
