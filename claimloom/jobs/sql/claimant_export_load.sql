SELECT file_name, line_no, listed[1] AS case_number, listed[2] AS salutation, lower(listed[3]) AS first_name,
    listed[4] AS middle_name, lower(listed[5]) AS last_name, day_first(listed[6]) AS birth_date, listed[7] AS gender
FROM report_values
WHERE folder = 'claimants'
