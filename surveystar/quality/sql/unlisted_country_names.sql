WITH entries AS (
    SELECT lower(trim(regexp_replace(country_name, '[[:space:]\x{A0}]+', ' ', 'g'), ' ')) AS plain,
           CASE WHEN count(*) = 1 THEN min(country_name) END AS listed_name
    FROM countries
    GROUP BY plain
)
SELECT country_name, count(*) AS row_count, listed_name
FROM panel_rows
LEFT JOIN entries ON plain = lower(trim(regexp_replace(country_name, '[[:space:]\x{A0}]+', ' ', 'g'), ' '))
WHERE (NOT isnan(y2017) OR NOT isnan(y2022))
  AND country_name IS NOT NULL
  AND country_name NOT IN (SELECT country_name FROM countries)
GROUP BY country_name, listed_name
