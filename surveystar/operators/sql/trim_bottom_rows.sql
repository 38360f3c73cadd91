WITH delivered AS (SELECT *, 'panel' AS file_name FROM panel_rows)
SELECT country_name, series_name, y2017, y2022
FROM {{operators/trim_marks}}
WHERE NOT is_trimmed
