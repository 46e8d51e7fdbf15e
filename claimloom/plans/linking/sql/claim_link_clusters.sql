WITH RECURSIVE tied AS (
    SELECT DISTINCT a.benefit_id AS one, b.benefit_id AS other
    FROM complete_claim_links a
    JOIN complete_claim_links b ON a.member_number = b.member_number AND a.claim_type = b.claim_type
), reached (benefit_id, origin) AS (
    SELECT one, one FROM tied
    UNION
    SELECT t.other, r.origin FROM reached r JOIN tied t ON t.one = r.benefit_id WHERE r.origin < t.other
)
SELECT member_number, claim_type, benefit_id, cluster_id,
    count(DISTINCT [member_number, claim_type]) OVER (PARTITION BY cluster_id) AS claim_count,
    count(DISTINCT benefit_id) OVER (PARTITION BY cluster_id) AS benefit_count
FROM complete_claim_links
JOIN (SELECT benefit_id, min(origin) AS cluster_id FROM reached GROUP BY benefit_id) USING (benefit_id)
