SELECT source, member_number,
    CASE
        WHEN source <> 'regulator2' THEN claim_type
        WHEN plain_type = 'Death' THEN 'Death with TI'
        ELSE plain_type
    END AS claim_type,
    event_date, notified_date, decision_date, status,
    CASE source
        WHEN 'database' THEN CASE
            WHEN status ILIKE '%decline%' OR status ILIKE '%settle%' THEN 'Decline'
            WHEN status ILIKE '%withdra%' THEN 'Withdraw'
            WHEN status ILIKE '%undetermine%' THEN NULL
            WHEN status ILIKE '%admit%' THEN 'Admit'
            ELSE status
        END
        WHEN 'regulator1' THEN nullif(status, 'Undetermined')
        ELSE CASE
            WHEN status LIKE '%admitted (excluding%' THEN 'Admit'
            WHEN regexp_matches(
                status, 'contractual|exclusion|eligibility|innocent|fraud|settlement|gratia|decline', 'i'
            ) THEN 'Decline'
            WHEN status ILIKE '%withdraw%' THEN 'Withdraw'
            WHEN status NOT ILIKE '%undetermined%' THEN status
        END
    END AS outcome,
    CASE WHEN source <> 'database' THEN amount_paid END AS amount_paid,
    CASE WHEN source <> 'regulator2' THEN sum_insured END AS sum_insured
FROM (
    SELECT *, regexp_replace(claim_type, '-Any|-Own|-Other|-Personal', '', 'g') AS plain_type FROM claim_returns
)
WHERE source IN ('database', 'regulator1', 'regulator2')
