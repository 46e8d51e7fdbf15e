SELECT * REPLACE (if(claim_type = 'Death', 'Death with TI', claim_type) AS claim_type)
FROM (SELECT * FROM link_legacy_claims UNION ALL SELECT * FROM current_only_claims)
