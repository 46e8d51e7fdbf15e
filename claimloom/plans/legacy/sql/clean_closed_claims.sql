SELECT member_number, claim_type, scheme_number, scheme_name, customer_name, gender,
    day_first(birth_date) AS birth_date, day_first(event_date) AS event_date,
    day_first(notified_date) AS notified_date, day_first(decision_date) AS decision_date, finalised_date,
    if(claim_type = 'DII', insured_amount::DOUBLE / 12, insured_amount::DOUBLE) AS sum_insured,
    amount_paid, cause, closed_reason, decision
FROM finalised_claim_rows
QUALIFY count(*) OVER (PARTITION BY member_number, claim_type) = 1
