SELECT row_no, rule_no, message, true AS in_claims_list
FROM (
    SELECT *, coalesce(list_contains((SELECT undetermined_outcomes FROM rule_settings), outcome), false) AS undetermined
    FROM claims_to_check
), LATERAL (
    VALUES
        (13, 'Decision Date without Outcome', (outcome IS NULL OR undetermined) AND decision_date IS NOT NULL),
        (14, 'Outcome without Decision Date',
            NOT undetermined AND outcome <> 'Needs Investigation' AND decision_date IS NULL),
        (17, 'Claim Outcome Requires Investigation',
            regexp_matches(outcome, 'Contradictory Outcome|CHECK RULE|Needs Investigation')),
        (18, 'No claim Outcome', nullif(outcome, '0') IS NULL),
        (24, 'Missing Sum Insured', (benefit_amount IS NULL OR benefit_amount < 0) AND NOT undetermined)
) AS verdicts (rule_no, message, fires)
WHERE fires
