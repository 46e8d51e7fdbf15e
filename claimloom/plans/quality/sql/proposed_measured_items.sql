-- with claims_to_check: SELECT row_number() OVER () AS row_no, * FROM bind_claims_job
-- with rule_settings: SELECT * FROM proposed_rule_settings
SELECT * FROM measured_items
