-- One row per country and percentage label, with each year's largest value from 0 to 100.
SELECT country_name, series_name,
       max(y2017) FILTER (y2017 BETWEEN 0 AND 100) AS y2017,
       max(y2022) FILTER (y2022 BETWEEN 0 AND 100) AS y2022
FROM panel_rows
WHERE country_name IS NOT NULL AND contains(series_name, '(%')
GROUP BY ALL
