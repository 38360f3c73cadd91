WITH stretches AS (
    SELECT country_name, series_name, year AS from_year, value AS from_value,
           lead(year) OVER series AS to_year, lead(value) OVER series AS to_value
    FROM {{analysis/observed_history}}
    WINDOW series AS (PARTITION BY country_name, series_name ORDER BY year)
), years AS (
    SELECT *, unnest(range(from_year, coalesce(to_year, 2023)))::INTEGER AS year FROM stretches
)
SELECT country_name, series_name, year,
       from_value + coalesce((to_value - from_value) * (year - from_year) / (to_year - from_year), 0) AS value,
       CASE WHEN year = from_year THEN 'observed' WHEN to_year IS NULL THEN 'carried'
            ELSE 'interpolated' END AS origin
FROM years
