SELECT country_name, series_name, y2017, y2022
FROM panel_rows
WHERE country_name IS NOT NULL AND series_name IS NOT NULL AND (NOT isnan(y2017) OR NOT isnan(y2022))
