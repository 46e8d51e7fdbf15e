SELECT l.file_name, l.line_no, l.line, l.folder, l.fields, h.fields AS header,
    CASE
        WHEN h.fields IS NULL THEN 'header'
        WHEN l.fields IS NULL THEN 'quotes'
        WHEN len(l.fields) < len(h.fields) THEN 'too_few'
        WHEN len(l.fields) > len(h.fields) THEN 'too_many'
    END AS reason
FROM parsed_report_lines l
JOIN parsed_report_lines h ON l.file_name = h.file_name AND h.section = 'header'
WHERE l.section = 'data'
