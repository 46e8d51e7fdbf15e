SELECT row_no, scheme_number, scheme_name, member_number, benefit_id, gender, birth_date, claim_type, event_date,
    notified_date, decision_date, outcome, cause, benefit_period, benefit_amount, amount_paid, tender_exceptions
FROM checked_claims
WHERE decision_date >= DATE '2014-11-13' OR outcome IN ('Under Assessment', 'Needs Investigation')
