WITH resent AS (
    SELECT min(row_no) AS first_row, unnest([min(row_no), max(row_no)]) AS row_no
    FROM claim_register
    WHERE member_number IS NOT NULL OR benefit_id IS NOT NULL
    GROUP BY member_number, benefit_id, claim_type
    HAVING count(*) > 1
), found AS (
    SELECT message, bool_or(r.row_no = first_row) AS at_first, bool_or(r.row_no <> first_row) AS at_last
    FROM resent r
    JOIN claim_messages m ON r.row_no = m.row_no
    GROUP BY first_row, message
)
SELECT message, count(*) FILTER (NOT at_last) AS resolved, count(*) FILTER (NOT at_first) AS introduced,
    count(*) FILTER (at_first AND at_last) AS remaining
FROM found
GROUP BY message
