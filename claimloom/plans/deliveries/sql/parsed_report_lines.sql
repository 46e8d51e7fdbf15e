WITH content AS (
    SELECT *, split_part(file_name, '/', 1) AS folder,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS from_start,
        row_number() OVER (PARTITION BY file_name ORDER BY line_no DESC) AS from_end
    FROM report_lines
    WHERE line <> '' AND CASE split_part(file_name, '/', 1)
        WHEN 'open' THEN line_no > 3 WHEN 'closed' THEN line_no > 4 WHEN 'payments' THEN line_no > 7 ELSE true
    END
)
SELECT *,
    CASE
        WHEN from_start = 1 THEN 'header'
        WHEN folder IN ('benefits', 'claimants') AND from_end <= 5 THEN 'footer'
        ELSE 'data'
    END AS section,
    CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))+') THEN list_transform(
        regexp_extract_all(',' || line, ',(?:"(?:[^"]|"")*"|[^",]*)'),
        lambda field: if(field LIKE ',"%', replace(substr(field, 3, length(field) - 3), '""', '"'), substr(field, 2))
    ) END AS fields
FROM content
