-- The panel rows of the CSV files, bound by position.
SELECT file_name, line_no, 'csv' AS file_format,
       cells[1] AS country_name, cells[2] AS series_name, numbers[3] AS y2017, numbers[4] AS y2022
FROM {{sources/csv_records}}
