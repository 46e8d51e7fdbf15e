WITH RECURSIVE successors AS (
    SELECT benefit_id, max(new_benefit_id) AS successor
    FROM claim_links
    WHERE benefit_id <> new_benefit_id
    GROUP BY benefit_id
), ended (benefit_id, final_id, hops) AS (
    SELECT benefit_id, successor, 1 FROM successors WHERE successor NOT IN (SELECT benefit_id FROM successors)
    UNION ALL
    SELECT s.benefit_id, e.final_id, e.hops + 1 FROM successors s JOIN ended e ON s.successor = e.benefit_id
)
SELECT s.benefit_id, e.final_id, e.hops, e.hops IS NULL AS in_loop
FROM successors s
LEFT JOIN ended e ON s.benefit_id = e.benefit_id
