WITH delivered AS {{sources/csv_rows}}
SELECT file_name, trim_position::INTEGER AS trim_position, country_name, series_name, y2017, y2022
FROM {{operators/trim_marks}}
WHERE is_trimmed AND has_value AND series_name IS NOT NULL
