SELECT (3 - grouping(scheme_number) - grouping(claim_type) - grouping(event_year))::INTEGER AS level,
    scheme_number, claim_type, event_year, count(*) AS claims,
    count(*) FILTER (outcome IN ('Admit', 'Ex-Gratia')) AS admitted,
    count(*) FILTER (outcome = 'Decline') AS declined,
    coalesce(sum(amount_paid), 0)::DECIMAL(18, 2) AS amount_paid,
    declined / nullif(admitted + declined, 0) AS decline_rate
FROM (SELECT *, year(event_date)::INTEGER AS event_year FROM latest_claim_versions)
GROUP BY ROLLUP (scheme_number, claim_type, event_year)
