SELECT claim_type, year(notified_date)::INTEGER AS notified_year, list(decision_date - notified_date) AS delays
FROM claim_register
WHERE notified_date >= DATE '1990-01-01' AND decision_date >= notified_date
GROUP BY claim_type, notified_year
