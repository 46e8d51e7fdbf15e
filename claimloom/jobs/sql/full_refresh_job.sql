-- with claims_to_check: SELECT row_number() OVER () AS row_no, * FROM bind_claims_job
SELECT * EXCLUDE (row_no) FROM checked_claims
