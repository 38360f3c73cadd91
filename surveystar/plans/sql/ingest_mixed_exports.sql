WITH delivered AS ({{sources/csv_rows}} UNION ALL {{sources/json_rows}})
SELECT file_name, file_format, series_name, y2017, y2022
FROM {{operators/trim_marks}}
WHERE has_value AND NOT is_trimmed
