SELECT row_no, rule_no, message, rule_no <> 26 AS in_claims_list
FROM (SELECT *, (SELECT earliest_date FROM rule_settings) AS earliest_date FROM claims_to_check), LATERAL (
    VALUES
        (25, 'Date Joined Fund after Date of Event',
            event_date < joined_date AND regexp_matches(outcome, 'admit|investigation|contradictory|check', 'i')),
        (26, 'Date Notified prior to Date Incurred', notified_date < event_date),
        (27, 'Decision Date prior to Date Notified', decision_date < notified_date),
        (28, 'Payment Start Date prior to Date Incurred', first_paid < event_date),
        (30, 'Incorrect Date Incurred', event_date < earliest_date),
        (31, 'Incorrect Date Notified', notified_date < earliest_date)
) AS verdicts (rule_no, message, fires)
WHERE fires
