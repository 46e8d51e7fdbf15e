-- with claims_to_check: SELECT row_number() OVER () AS row_no, * FROM bind_claims_job
SELECT 'outcome' AS measure, outcome AS item, amount_paid FROM checked_claims
UNION ALL
SELECT 'descoped', closed_reason, amount_paid FROM descoped_benefits_with_payment
UNION ALL
SELECT *
FROM (
    SELECT measure, unnest(string_split(regexp_replace(listed, ' - $', ''), ' - ')) AS item, amount_paid
    FROM checked_claims, LATERAL (VALUES ('tender', tender_exceptions), ('claims', claims_exceptions)) l (measure, listed)
)
WHERE item <> ''
