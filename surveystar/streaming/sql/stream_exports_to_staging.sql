SELECT file_name, line_no, country_name, series_name, y2017, y2022
FROM ({{sources/csv_rows}} UNION ALL {{sources/json_rows}})
WHERE series_name IS NOT NULL AND (NOT isnan(y2017) OR NOT isnan(y2022))
