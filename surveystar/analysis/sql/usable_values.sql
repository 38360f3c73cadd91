-- The largest 2022 value from 0 to 100 of each country and label.
SELECT country_name, series_name, max(y2022) AS value
FROM panel_rows
WHERE country_name IS NOT NULL AND series_name IS NOT NULL AND y2022 BETWEEN 0 AND 100
GROUP BY ALL
