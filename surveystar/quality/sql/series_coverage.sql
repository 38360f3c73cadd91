WITH flagged AS (
    SELECT *, bool_or(isfinite(y2017)) OVER series AND bool_or(isfinite(y2022)) OVER series AS in_both
    FROM panel_rows
    WINDOW series AS (PARTITION BY country_name, series_name)
)
SELECT series_name, count(*) AS row_count,
       count(*) FILTER ((isfinite(y2017) OR isfinite(y2022)) IS NOT TRUE) AS empty_rows,
       count(DISTINCT country_name) AS countries_listed,
       count(DISTINCT country_name) FILTER (isfinite(y2017)) AS countries_2017,
       count(DISTINCT country_name) FILTER (isfinite(y2022)) AS countries_2022,
       count(DISTINCT country_name) FILTER (in_both) AS countries_both
FROM flagged
GROUP BY series_name
