-- One row per country and label, with each year's largest finite value.
SELECT country_name, series_name,
       max(y2017) FILTER (isfinite(y2017)) AS y2017,
       max(y2022) FILTER (isfinite(y2022)) AS y2022
FROM panel_rows
WHERE country_name IS NOT NULL AND series_name IS NOT NULL AND (isfinite(y2017) OR isfinite(y2022))
GROUP BY ALL
