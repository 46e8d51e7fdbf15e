SELECT row_no, rule_no, message, in_claims_list
FROM (
    SELECT *, coalesce(claim_type <> 'DII', false) AS lump,
        list_contains((SELECT undetermined_outcomes FROM rule_settings), outcome) AS undetermined,
        nullif(amount_paid, 0) - benefit_amount::DECIMAL(20, 2) AS excess
    FROM claims_to_check
), LATERAL (
    VALUES
        (15, 'Missing Payment Start Date', claim_type = 'DII' AND amount_paid > 0 AND first_paid IS NULL, true),
        (16, 'Missing Payment End Date', claim_type = 'DII' AND amount_paid > 0 AND last_paid IS NULL, true),
        (20, 'Admit no Payment', outcome IN ('Admit', 'Ex-Gratia') AND amount_paid IS NULL, lump),
        (21, 'Non-Admit with Payment',
            (outcome IN ('Decline', 'Withdraw') OR undetermined) AND amount_paid <> 0, true),
        (22, 'Amount Paid over SI', lump AND excess > 0, abs(excess) > 1),
        (23, 'Amount Paid under SI', lump AND excess < 0, abs(excess) > 1)
) AS verdicts (rule_no, message, fires, in_claims_list)
WHERE fires
