SELECT *
FROM (
    SELECT row_no, sheet_name, without_white_space(benefit_id) AS benefit_id, start_date, end_date, amount
    FROM payment_lines
    WHERE source = 'sheet'
)
WHERE benefit_id NOT IN ('N/A', 'NA')
    AND benefit_id NOT IN (SELECT benefit_id FROM benefits WHERE business_type = 'Group')
