SELECT scheme_number, scheme_name, NULL::VARCHAR AS member_number, benefit_id, legacy_claim_number,
    coalesce(first_name, 'na') || ',' || coalesce(last_name, 'na') AS name, gender, birth_date, claim_type,
    event_date, notified_date, notified_date AS reported_date, decision_date, waiting_period, waiting_units,
    benefit_amount::DOUBLE AS benefit_amount, outcome, closed_reason, closed_date, cause, benefit_period,
    benefit_end_date, joined_date, amount_paid, first_paid, last_paid, processed_date, run_date, rollup_notes
FROM handed_over_current_claims c
WHERE NOT EXISTS (SELECT 1 FROM link_legacy_claims l WHERE l.benefit_id IS NOT DISTINCT FROM c.benefit_id)
