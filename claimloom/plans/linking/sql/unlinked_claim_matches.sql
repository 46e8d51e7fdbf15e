-- DuckDB counts edits in bytes, so the code points of each pair are first renamed to single bytes.
WITH cases AS (
    SELECT b.case_number, day_first(b.event_date) AS event_date, day_first(c.birth_date) AS birth_date,
        lower(c.first_name || ' ' || c.last_name) AS name
    FROM benefits b
    JOIN case_records c ON c.kind = 'claimant' AND b.case_number = c.case_number
    WHERE b.business_type = 'Group'
), pairs AS (
    SELECT o.member_number, o.claim_type, c.case_number,
        regexp_extract_all(o.first_name || ' ' || o.last_name, '(?s).') AS one,
        regexp_extract_all(c.name, '(?s).') AS other
    FROM clean_open_claims o
    JOIN cases c ON o.event_date = c.event_date AND o.birth_date = c.birth_date
    WHERE o.member_number IS NOT NULL AND o.claim_type IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM complete_claim_links k WHERE k.member_number = o.member_number AND k.claim_type = o.claim_type
    )
), distances AS (
    SELECT member_number, claim_type, case_number, min(levenshtein(
        array_to_string(list_transform(one, lambda letter: chr(list_position(alphabet, letter))), ''),
        array_to_string(list_transform(other, lambda letter: chr(list_position(alphabet, letter))), '')
    ))::INTEGER AS distance
    FROM (SELECT *, list_distinct(one || other) AS alphabet FROM pairs)
    WHERE one IS NOT NULL AND other IS NOT NULL
    GROUP BY member_number, claim_type, case_number
)
SELECT *, row_number() OVER (PARTITION BY member_number, claim_type ORDER BY distance, case_number) = 1 AS best
FROM distances
WHERE distance <= 2
