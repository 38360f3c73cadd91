WITH delivered AS (
    SELECT country_name, series_name,
           max(y2017) FILTER (isfinite(y2017)) AS new_2017,
           max(y2022) FILTER (isfinite(y2022)) AS new_2022
    FROM {{sources/csv_rows}}
    WHERE country_name IS NOT NULL AND series_name IS NOT NULL AND (isfinite(y2017) OR isfinite(y2022))
    GROUP BY ALL
), published AS (
    SELECT country_name, series_name, y2017 AS old_2017, y2022 AS old_2022
    FROM {{operators/largest_values}}
    WHERE country_name IN (SELECT country_name FROM delivered)
)
SELECT country_name, series_name,
       CASE WHEN published.series_name IS NULL THEN 'added'
            WHEN delivered.series_name IS NULL THEN 'removed' ELSE 'changed' END AS difference,
       old_2017, old_2022, new_2017, new_2022
FROM published
FULL JOIN delivered USING (country_name, series_name)
WHERE old_2017 IS DISTINCT FROM new_2017 OR old_2022 IS DISTINCT FROM new_2022
