WITH flags AS (
    SELECT DISTINCT b.benefit_id,
        contribution AND category IS NOT DISTINCT FROM 'Group GSC'
            AND count(*) OVER (PARTITION BY b.case_number, category, event_date, additional) = 1 AS misaligned,
        count(*) OVER (PARTITION BY b.case_number, benefit_amount) > 1 AS same_amount,
        count(DISTINCT CASE WHEN NOT contribution THEN benefit_amount = 1 END)
            OVER (PARTITION BY b.case_number, event_date) = 2 AS dollar_pair
    FROM typed_benefits b
    LEFT JOIN case_records c ON c.kind = 'claimant' AND b.case_number = c.case_number
    LEFT JOIN case_records p ON p.kind = 'policy' AND b.case_number = p.case_number
)
SELECT *,
    if(misaligned, 'SC DoE misaligned with Core/Additional Benefit - ', '')
        || if(same_amount, 'Multiple BCs with the same Benefit Amount in the same Case - ', '')
        || if(dollar_pair, '<Additional Benefit, Core Benefit> pair with $1 Sum Insured - ', '') AS rollup_notes
FROM flags
