WITH files AS (
    SELECT file_name, folder, list_transform(fields, lambda field: without_white_space(field)) AS names
    FROM parsed_report_lines
    WHERE section = 'header' AND fields IS NOT NULL
), counted AS (
    SELECT file_name, column_name, f.folder, len(list_filter(names, lambda name: name = column_name)) AS times
    FROM files f
    JOIN (SELECT DISTINCT folder, unnest(names) AS column_name FROM files) n ON f.folder = n.folder
), compared AS (
    SELECT *, count(*) FILTER (times > 0) OVER same_name AS files_with, count(*) OVER same_name AS folder_files
    FROM counted
    WINDOW same_name AS (PARTITION BY folder, column_name)
)
SELECT file_name, column_name, folder,
    CASE
        WHEN files_with > folder_files / 2 AND times = 0 THEN 'missing'
        WHEN files_with <= folder_files / 2 AND times > 0 THEN 'extra'
        WHEN times > 1 THEN 'repeated'
    END AS problem,
    files_with
FROM compared
WHERE problem IS NOT NULL
