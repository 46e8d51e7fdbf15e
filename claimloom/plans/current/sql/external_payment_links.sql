-- with reporting_period: SELECT DATE '2019-09-30' AS end_date
SELECT t.external_claim, t.amount_paid, count(c.benefit_id) AS candidates,
    CASE count(c.benefit_id) WHEN 0 THEN 'unmatched' WHEN 1 THEN 'linked' ELSE 'ambiguous' END AS link_state,
    coalesce(string_agg(DISTINCT c.benefit_id, ',' ORDER BY c.benefit_id), '') AS benefit_ids
FROM external_payment_totals t
LEFT JOIN current_claims_job c ON t.external_claim = c.external_claim
GROUP BY t.external_claim, t.amount_paid
