SELECT file_name, line_no, named['schemenumber'] AS scheme_number, named['membernumber'] AS member_number,
    named['paymenttype'] AS payment_type, read_amount(named['grossamount']) AS gross_amount,
    day_first(named['processeddate']) AS processed_date, day_first(named['startdate']) AS start_date,
    day_first(named['enddate']) AS end_date
FROM report_values
WHERE folder = 'payments'
