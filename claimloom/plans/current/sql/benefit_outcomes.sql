WITH dated AS (
    SELECT *, day_first(decision_date) AS decided FROM benefits WHERE business_type = 'Group'
), restated AS (
    SELECT benefit_id, status AS stored_status, status, closed_reason, closed_category, decided AS decision_date
    FROM dated
    WHERE decided IS NULL OR decided <= (SELECT end_date FROM reporting_period)
    UNION ALL
    SELECT benefit_id, status, 'Pending', NULL, NULL, NULL
    FROM dated
    WHERE decided > (SELECT end_date FROM reporting_period)
)
SELECT benefit_id,
    CASE WHEN stored_status = 'Closed' THEN 'Closed' WHEN stored_status IS NOT NULL THEN 'Open' END AS open_status,
    status, closed_reason, closed_category, decision_date,
    CASE
        WHEN status = 'Approved' OR (status = 'Closed' AND closed_category = 'Approved') THEN 'Admit'
        WHEN status = 'Denied' OR (status = 'Closed' AND closed_category = 'Denied') THEN 'Decline'
        WHEN status = 'Closed' AND closed_category = 'None' THEN 'Withdraw'
        WHEN status = 'Closed' THEN closed_category
        WHEN list_contains((SELECT undecided_statuses FROM rule_settings), status) THEN 'Under Assessment'
        ELSE 'Needs Investigation'
    END AS outcome
FROM restated
