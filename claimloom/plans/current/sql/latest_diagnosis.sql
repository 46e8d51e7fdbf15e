SELECT case_number, diagnosis_date, coalesce(medical_code, medical_description) AS cause
FROM (
    SELECT *, coalesce(day_first(start_date), day_first(created_date)) AS diagnosis_date
    FROM case_records
    WHERE kind = 'diagnosis' AND diagnosis_type IN ('Primary', 'Cause of Death')
)
WHERE diagnosis_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY case_number ORDER BY diagnosis_date DESC, row_no) = 1
