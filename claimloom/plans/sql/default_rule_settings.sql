-- The lists that claims staff maintain, and the earliest plausible date.
SELECT ['not', 'use', 'bulk member 1', 'bulk', 'member', 'do not', 'do not use', 'not use'] AS placeholder_names,
    ['Processed', 'Approved', 'Released'] AS valid_payment_statuses,
    [
        'Pending', 'Under Assessment', 'Re-insurer Approval Required', 'Submitted for Approval',
        'Trustee Referral Required', 'Trustee Referral Completed', 'Approval Rejected'
    ] AS undecided_statuses,
    ['Not a Legitimate Benefit', 'Duplicate Claim in the Administration System'] AS descoped_reasons,
    ['Admit', 'Decline', 'Withdraw'] AS folded_outcomes,
    ['Open', 'Pending', 'Under Assessment'] AS undetermined_outcomes,
    DATE '1990-01-01' AS earliest_date
