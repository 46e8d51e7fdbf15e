SELECT file_name, line_no, named['casenumber'] AS case_number, named['diagnosistype'] AS diagnosis_type,
    day_first(named['startdate']) AS start_date, day_first(named['createddate']) AS created_date,
    named['medicalcode'] AS medical_code, named['medicaldescription'] AS medical_description
FROM report_values
WHERE folder = 'diagnosis'
