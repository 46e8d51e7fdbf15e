SELECT * REPLACE (
    missing_as_null(benefit_id) AS benefit_id, missing_as_null(claim_type) AS claim_type,
    missing_as_null(scheme_number) AS scheme_number, missing_as_null(scheme_name) AS scheme_name,
    missing_as_null(first_name) AS first_name, missing_as_null(last_name) AS last_name,
    missing_as_null(gender) AS gender, missing_as_null(cause) AS cause, missing_as_null(outcome) AS outcome,
    missing_as_null(benefit_period) AS benefit_period, missing_as_null(closed_reason) AS closed_reason,
    missing_as_null(waiting_units) AS waiting_units, missing_as_null(rollup_notes) AS rollup_notes,
    missing_as_null(legacy_claim_number) AS legacy_claim_number
)
FROM current_claims_job
