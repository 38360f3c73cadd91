SELECT country_name, series_name, count(*) AS row_count,
       count(DISTINCT (coalesce(y2017, 'NaN'), coalesce(y2022, 'NaN'))) AS version_count,
       max(y2017) FILTER (isfinite(y2017)) - min(y2017) FILTER (isfinite(y2017)) AS spread_2017,
       max(y2022) FILTER (isfinite(y2022)) - min(y2022) FILTER (isfinite(y2022)) AS spread_2022
FROM panel_rows
WHERE country_name IS NOT NULL AND series_name IS NOT NULL
GROUP BY country_name, series_name
HAVING count(*) > 1
