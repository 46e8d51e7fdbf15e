SELECT * REPLACE (
    [name FOR name IN placeholder_names IF name <> 'bulk member 1'] AS placeholder_names,
    ['Processed', 'Released'] AS valid_payment_statuses,
    undecided_statuses || ['On Hold'] AS undecided_statuses,
    descoped_reasons || ['Recovered'] AS descoped_reasons,
    ['Admit', 'Decline'] AS folded_outcomes,
    undetermined_outcomes || ['Transferred'] AS undetermined_outcomes,
    DATE '2011-01-01' AS earliest_date
)
FROM default_rule_settings
