SELECT k.member_number, k.claim_type,
    coalesce(o.scheme_number, c.scheme_number) AS scheme_number,
    coalesce(o.scheme_name, c.scheme_name) AS scheme_name,
    if(o.first_name IS NULL, c.customer_name, o.first_name || ', ' || coalesce(o.last_name, 'NA')) AS name,
    coalesce(o.gender, c.gender) AS gender,
    coalesce(o.birth_date, c.birth_date) AS birth_date,
    coalesce(o.joined_date, e.joined_date) AS joined_date,
    coalesce(o.occupation_class, e.occupation_class) AS occupation_class,
    coalesce(o.hazardous, e.hazardous) AS hazardous,
    coalesce(o.event_date, c.event_date) AS event_date,
    coalesce(o.notified_date, c.notified_date) AS notified_date,
    c.decision_date, c.finalised_date,
    coalesce(o.waiting_period, e.waiting_period) AS waiting_period,
    coalesce(o.benefit_period, e.benefit_period) AS benefit_period,
    coalesce(o.benefit_end_date, e.benefit_end_date) AS benefit_end_date,
    coalesce(o.expected_closure_date, e.expected_closure_date) AS expected_closure_date,
    coalesce(o.indexation, e.indexation) AS indexation,
    coalesce(o.reopened, e.reopened) AS reopened,
    coalesce(o.cause, c.cause) AS cause,
    c.decision, c.closed_reason,
    coalesce(c.sum_insured, o.sum_insured) AS sum_insured,
    list_max([c.amount_paid, p.amount_paid]) AS amount_paid,
    p.first_paid, p.last_paid, p.processed_date, p.multiple_payments, o.run_date,
    coalesce(o.status, 'Closed') AS status
FROM (
    SELECT member_number, claim_type FROM combine_open_claims
    UNION
    SELECT member_number, claim_type FROM clean_closed_claims
) k
LEFT JOIN combine_open_claims o
    ON k.member_number IS NOT DISTINCT FROM o.member_number AND k.claim_type IS NOT DISTINCT FROM o.claim_type
LEFT JOIN clean_closed_claims c
    ON k.member_number IS NOT DISTINCT FROM c.member_number AND k.claim_type IS NOT DISTINCT FROM c.claim_type
LEFT JOIN consolidate_legacy_payments p
    ON k.member_number IS NOT DISTINCT FROM p.member_number AND k.claim_type IS NOT DISTINCT FROM p.claim_type
LEFT JOIN clean_old_claims e
    ON k.member_number IS NOT DISTINCT FROM e.member_number AND k.claim_type IS NOT DISTINCT FROM e.claim_type
