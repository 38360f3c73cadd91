WITH files AS (
    SELECT file_name, regexp_extract(lower(file_name), '\.(csv|json)$', 1) AS extension, count(*) AS line_count
    FROM export_lines
    GROUP BY ALL
), loaded AS (
    SELECT file_name, count(line_no) AS row_count, 4 AS column_count,
           count(line_no) FILTER (series_name IS NULL) AS unlabelled_rows,
           count(line_no) FILTER (coalesce(isnan(y2017), true) AND coalesce(isnan(y2022), true)) AS empty_rows
    FROM files
    LEFT JOIN ({{sources/csv_rows}} UNION ALL {{sources/json_rows}}) USING (file_name)
    WHERE extension <> ''
    GROUP BY file_name
)
SELECT file_name, coalesce(nullif(extension, ''), 'unsupported') AS file_format, line_count,
       row_count, column_count, unlabelled_rows, empty_rows
FROM files
LEFT JOIN loaded USING (file_name)
