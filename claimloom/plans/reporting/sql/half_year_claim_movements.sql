WITH claims AS (
    SELECT claim_type, outcome, notified_date,
        CASE WHEN decision_date IS NOT NULL AND outcome IN ('Admit', 'Ex-Gratia', 'Decline', 'Withdraw')
            THEN greatest(decision_date, notified_date) END AS decided,
        (DATE '2014-01-01' + to_months(6 * unnest(range(12))::INTEGER))::DATE AS period_start
    FROM latest_claim_versions
    WHERE notified_date IS NOT NULL
), timed AS (
    SELECT *, decided >= period_start AND decided < period_start + INTERVAL 6 MONTH AS decided_now,
        notified_date >= period_start AND notified_date < period_start + INTERVAL 6 MONTH AS notified_now
    FROM claims
)
SELECT claim_type, period_start,
    count(*) FILTER (notified_date < period_start) - count(*) FILTER (decided < period_start) AS opening,
    count(*) FILTER (notified_now) AS notified,
    count(*) FILTER (decided_now AND outcome IN ('Admit', 'Ex-Gratia')) AS admitted,
    count(*) FILTER (decided_now AND outcome = 'Decline') AS declined,
    count(*) FILTER (decided_now AND outcome = 'Withdraw') AS withdrawn,
    opening + notified - admitted - declined - withdrawn AS closing
FROM timed
GROUP BY claim_type, period_start
