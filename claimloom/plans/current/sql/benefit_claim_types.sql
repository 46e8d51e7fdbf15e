WITH phrases (place, phrase, claim_type) AS (
    VALUES
        (1, 'Income Protection', 'DII'), (2, 'Business Expense', NULL), (3, 'Terminal Illness', 'Death'),
        (4, 'Critical Illness', NULL), (5, 'Total and Permanent Disability', 'TPD'),
        (6, 'Involuntary Unemployment', NULL), (7, 'Disablement', 'TPD'), (8, 'Death Benefit', 'Death'),
        (9, 'Life Cover', 'Death'), (10, 'Death - Group', 'Death'), (11, 'Accidental Death', NULL),
        (12, 'Accidental Injury', NULL), (13, 'Premium Waiver', NULL), (14, 'Super Contribution', NULL),
        (15, 'Hospital', 'Hospital Benefit')
)
SELECT benefit_id, benefit_name, coalesce(p.claim_type, p.phrase, benefit_name) AS claim_type,
    coalesce(benefit_name LIKE '%Additional%', false) AS additional
FROM benefits
LEFT JOIN phrases p ON contains(lower(benefit_name), lower(p.phrase))
WHERE business_type = 'Group'
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY p.place) = 1
