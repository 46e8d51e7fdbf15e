SELECT policy_number, row_no, day_first(birth_date) AS birth_date,
    CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' ELSE nullif(gender, 'U') END AS gender,
    day_first(joined_date) AS joined_date, occupation_class
FROM case_records
WHERE kind = 'membership'
QUALIFY row_no = max(row_no) OVER (PARTITION BY policy_number)
