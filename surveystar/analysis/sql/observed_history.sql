-- The largest finite value of each country, label and year of the many-year panel.
SELECT country_name, series_name, year, max(value) AS value
FROM {{operators/unpivot_year_columns}}
WHERE country_name IS NOT NULL AND series_name IS NOT NULL AND isfinite(value)
GROUP BY ALL
