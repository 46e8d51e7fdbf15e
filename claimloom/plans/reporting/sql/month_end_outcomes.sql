-- with reporting_period: SELECT DATE '2019-11-30' AS end_date
SELECT as_at, claim_type, if(decision_date > as_at, 'Under Assessment', outcome) AS outcome,
    count(*) AS benefit_count, sum(benefit_amount)::DECIMAL(18, 2) AS benefit_amount
FROM typed_benefits
JOIN (SELECT last_day(make_date(2019, unnest(generate_series(6, 11)), 1)) AS as_at) ON notified_date <= as_at
WHERE case_type = 'Claim' AND case_status <> 'Incomplete'
GROUP BY 1, 2, 3
