WITH RECURSIVE cases AS (
    SELECT case_number, kind, nullif(policy_number, '') AS policy_number,
        nullif(lower(first_name), '') AS first_name, nullif(lower(last_name), '') AS last_name,
        day_first(birth_date) AS birth_date
    FROM case_records
    WHERE kind IN ('claimant', 'policy') AND case_number IS NOT NULL
), tied AS (
    SELECT a.case_number AS one, b.case_number AS other
    FROM cases a JOIN cases b USING (kind, policy_number)
    WHERE kind = 'policy'
    UNION
    SELECT a.case_number, b.case_number
    FROM cases a JOIN cases b USING (kind, first_name, last_name, birth_date)
    WHERE kind = 'claimant'
), reached (case_number, origin) AS (
    SELECT case_number, case_number FROM cases
    UNION
    SELECT t.other, r.origin FROM reached r JOIN tied t ON t.one = r.case_number WHERE r.origin < t.other
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS case_count
FROM (SELECT case_number, min(origin) AS cluster_id FROM reached GROUP BY case_number)
