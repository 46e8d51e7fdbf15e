-- with reporting_period: SELECT DATE '2019-09-30' AS end_date
SELECT c.* EXCLUDE (candidates) REPLACE (
    (coalesce(t.amount_paid, 0) + c.sheet_paid)::DECIMAL(18, 2) AS amount_paid,
    list_min([c.first_paid, t.first_paid]) AS first_paid,
    list_max([c.last_paid, t.last_paid]) AS last_paid,
    list_max([c.processed_date, t.processed_date]) AS processed_date,
    coalesce(m.joined_date, c.joined_date) AS joined_date,
    coalesce(m.birth_date, c.birth_date) AS birth_date,
    coalesce(m.gender, c.gender) AS gender
), m.occupation_class
FROM (SELECT *, count(*) OVER (PARTITION BY external_claim) AS candidates FROM current_claims_job) c
LEFT JOIN external_payment_totals t ON t.external_claim = if(c.candidates = 1, c.external_claim, NULL)
LEFT JOIN latest_membership m ON c.policy_number IS NOT DISTINCT FROM m.policy_number
