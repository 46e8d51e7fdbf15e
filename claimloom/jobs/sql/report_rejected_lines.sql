SELECT file_name, line_no, reason, line FROM report_data_lines WHERE reason IS NOT NULL
