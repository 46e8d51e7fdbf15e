-- with open_claims: SELECT * FROM main.open_claims SEMI JOIN listed_schemes USING (scheme_number)
-- with closed_claims: SELECT * FROM main.closed_claims SEMI JOIN listed_schemes USING (scheme_number)
-- with legacy_payments: SELECT * FROM main.legacy_payments SEMI JOIN listed_schemes USING (scheme_number)
SELECT * REPLACE (if(claim_type = 'Death', 'Death with TI', claim_type) AS claim_type)
FROM (
    SELECT * FROM link_legacy_claims
    UNION ALL
    SELECT * FROM current_only_claims SEMI JOIN listed_schemes USING (scheme_number)
)
