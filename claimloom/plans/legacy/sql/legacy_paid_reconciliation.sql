SELECT coalesce(c.member_number, p.member_number) AS member_number,
    coalesce(c.claim_type, p.claim_type) AS claim_type,
    c.amount_paid AS report_paid, p.amount_paid AS ledger_paid,
    (coalesce(c.amount_paid, 0) - coalesce(p.amount_paid, 0))::DECIMAL(18, 2) AS difference,
    CASE
        WHEN p.multiple_payments IS NULL THEN 'report_only'
        WHEN c.finalised_date IS NULL THEN 'ledger_only'
        WHEN c.amount_paid IS NULL OR p.amount_paid IS NULL THEN 'unknown'
        WHEN c.amount_paid = p.amount_paid THEN 'equal'
        ELSE 'different'
    END AS state
FROM clean_closed_claims c
FULL JOIN consolidate_legacy_payments p
    ON c.member_number IS NOT DISTINCT FROM p.member_number AND c.claim_type IS NOT DISTINCT FROM p.claim_type
