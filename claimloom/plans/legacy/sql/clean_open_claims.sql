SELECT member_number, m.claim_type, scheme_number, scheme_name, lower(first_name) AS first_name,
    lower(last_name) AS last_name, day_first(birth_date) AS birth_date, gender,
    day_first(joined_date) AS joined_date, occupation_class, hazardous, day_first(event_date) AS event_date,
    waiting_period, benefit_period, day_first(benefit_end_date) AS benefit_end_date,
    day_first(expected_closure_date) AS expected_closure_date,
    CASE
        WHEN m.claim_type = 'DII' THEN income_sum
        WHEN m.claim_type IN ('Death with TI', 'TI') THEN death_sum
        WHEN m.claim_type = 'TPD' THEN tpd_sum
        WHEN m.claim_type = 'Trauma' THEN trauma_sum
        ELSE 0
    END::DOUBLE AS sum_insured,
    cause, day_first(notified_date) AS notified_date, indexation, reopened, day_first(run_date) AS run_date
FROM open_claims o
LEFT JOIN claim_type_map m ON o.claim_type IS NOT DISTINCT FROM m.raw_type
WHERE layout = 'current'
    AND day_first(o.run_date) BETWEEN DATE '2014-01-01' AND DATE '2019-06-08'
    AND NOT list_has_any([lower(o.first_name), lower(o.last_name)], (SELECT placeholder_names FROM rule_settings))
