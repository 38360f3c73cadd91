SELECT country_name, series_name, count(*)::INTEGER AS year_count, min(year) AS first_year, max(year) AS last_year,
       avg(value) AS mean_value,
       CASE WHEN abs(regr_slope(value, year)) < 1e-9 THEN 0 ELSE regr_slope(value, year) END AS slope
FROM {{analysis/observed_history}}
GROUP BY country_name, series_name
HAVING count(*) >= 3
