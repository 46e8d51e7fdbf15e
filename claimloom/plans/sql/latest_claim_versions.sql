SELECT *, count(*) OVER claim AS versions
FROM claim_register
WHERE member_number IS NOT NULL OR benefit_id IS NOT NULL
WINDOW claim AS (PARTITION BY member_number, benefit_id, claim_type)
QUALIFY row_no = max(row_no) OVER claim
