SELECT * FROM dated_system_lines
WHERE list_contains((SELECT valid_payment_statuses FROM rule_settings), header_status)
    AND processed_date BETWEEN DATE '2019-06-08' AND (SELECT end_date FROM reporting_period)
