SELECT f.file_name, split_part(f.file_name, '/', 1) AS folder, len(h.fields)::INTEGER AS header_fields,
    coalesce(d.data_lines, 0) AS data_lines, coalesce(d.bad_lines, 0) AS bad_lines,
    day_first(r.run_text) AS run_date
FROM (SELECT DISTINCT file_name FROM report_lines) f
LEFT JOIN parsed_report_lines h ON f.file_name = h.file_name AND h.section = 'header'
LEFT JOIN (
    SELECT file_name, count(*) AS data_lines, count(reason) AS bad_lines FROM report_data_lines GROUP BY file_name
) d ON f.file_name = d.file_name
LEFT JOIN (
    SELECT file_name, regexp_extract_all(line, ' ([0-9]+/[0-9]+/[0-9]+)', 1)[-1] AS run_text
    FROM parsed_report_lines
    WHERE section = 'footer' AND from_end = 2
) r ON f.file_name = r.file_name
