SELECT row_no, rule_no, message, rule_no NOT IN (5, 7, 8, 9, 10) AS in_claims_list
FROM claims_to_check, LATERAL (
    VALUES
        (1, 'Missing Claim Number', benefit_id IS NULL AND member_number IS NULL),
        (2, 'Missing Waiting Period information',
            claim_type = 'DII' AND (waiting_period::VARCHAR || waiting_units) IS NULL),
        (3, 'Missing Claim Type', nullif(claim_type, '') IS NULL),
        (4, 'Missing Benefit Period', benefit_period = '' OR (benefit_period IS NULL AND claim_type = 'DII')),
        (5, 'Missing Gender', nullif(gender, '') IS NULL),
        (6, 'Missing Date of Birth', birth_date IS NULL),
        (7, 'Missing State Of Residence', true),
        (8, 'Missing Date Joined Fund', joined_date IS NULL),
        (9, 'Missing Member Category', true),
        (10, 'Missing Salary at Date of Claim', true),
        (11, 'Missing Date Incurred', event_date IS NULL),
        (12, 'Missing Date Notified', notified_date IS NULL),
        (19, 'Missing Source of Claim', nullif(cause, '') IS NULL)
) AS verdicts (rule_no, message, fires)
WHERE fires
