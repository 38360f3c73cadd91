-- The finite values of the panel's named rows, one per row and year.
SELECT country_name, series_name, year, CASE year WHEN 2017 THEN y2017 ELSE y2022 END AS value
FROM panel_rows, (VALUES (2017), (2022)) AS years(year)
WHERE country_name IS NOT NULL AND series_name IS NOT NULL AND isfinite(value)
