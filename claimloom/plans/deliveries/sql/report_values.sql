-- The cleaned values of each good line: by position in "listed", and by squeezed header in "named".
SELECT file_name, line_no, folder, listed,
    map(once, list_transform(once, lambda name: listed[list_position(names, name)])) AS named
FROM (
    SELECT *, list_transform(header, lambda name: lower(without_white_space(name))) AS names,
        list_distinct(names) AS once,
        list_transform(fields, lambda field: trim(field, ' ' || chr(9))) AS trimmed,
        list_transform(trimmed, lambda field: missing_as_null(field)) AS listed
    FROM report_data_lines
    WHERE reason IS NULL
)
