SELECT member_number, claim_type, scheme_number, scheme_name, first_name, last_name,
    iso_date(birth_date) AS birth_date, gender, day_first(joined_date) AS joined_date, occupation_class,
    hazardous, iso_date(event_date) AS event_date, waiting_period, benefit_period,
    day_first(benefit_end_date) AS benefit_end_date, day_first(expected_closure_date) AS expected_closure_date,
    CASE
        WHEN claim_type = 'DII' THEN income_sum::DOUBLE / 12
        WHEN claim_type IN ('Death with TI', 'TI') THEN death_sum::DOUBLE
        WHEN claim_type = 'Trauma' THEN trauma_sum::DOUBLE
        ELSE 0
    END AS sum_insured,
    cause, iso_date(notified_date) AS notified_date, indexation, reopened
FROM open_claims
WHERE layout = 'old'
QUALIFY row_no = min(row_no) OVER (PARTITION BY member_number, claim_type)
