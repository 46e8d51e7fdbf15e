SELECT *
FROM (
    SELECT row_no, scheme_number, member_number, benefit_id, notified_date,
        unnest(string_split(regexp_replace(claims_exceptions, ' - $', ''), ' - ')) AS message
    FROM checked_claims
)
WHERE message <> ''
