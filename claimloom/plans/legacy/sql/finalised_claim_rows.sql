SELECT c.* REPLACE (m.claim_type AS claim_type, day_first(finalised_date) AS finalised_date)
FROM closed_claims c
LEFT JOIN claim_type_map m ON c.claim_type IS NOT DISTINCT FROM m.raw_type
WHERE day_first(c.finalised_date) < DATE '2019-06-07'
