SELECT *, 'Open' AS status FROM clean_open_claims
UNION ALL
SELECT *, NULL, 'Closed'
FROM clean_old_claims earlier
WHERE NOT EXISTS (
    SELECT 1 FROM clean_open_claims o
    WHERE o.member_number IS NOT DISTINCT FROM earlier.member_number
        AND o.claim_type IS NOT DISTINCT FROM earlier.claim_type
)
