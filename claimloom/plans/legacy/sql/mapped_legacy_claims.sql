SELECT c.*, m.outcome
FROM (
    SELECT * REPLACE (
        coalesce(nullif(decision, ''), 'NA') AS decision,
        coalesce(nullif(closed_reason, ''), 'NA') AS closed_reason
    )
    FROM merge_legacy_claims
) c
LEFT JOIN lookup_sheets m
    ON m.sheet = 'outcome' AND m.outcome IS NOT NULL AND c.closed_reason <> 'Set up in error'
    AND c.claim_type IS NOT DISTINCT FROM m.claim_type
    AND c.decision = coalesce(m.decision, 'NA') AND c.closed_reason = coalesce(m.closed_reason, 'NA')
