WITH delivered AS {{sources/csv_rows}}
SELECT series_name, y2017, y2022
FROM {{operators/trim_marks}}
WHERE has_value AND NOT is_trimmed
