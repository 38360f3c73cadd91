WITH centred AS (
    SELECT *, median(value) OVER reports AS median_value
    FROM (SELECT DISTINCT * FROM {{operators/long_panel}})
    WINDOW reports AS (PARTITION BY series_name, year)
    QUALIFY count(*) OVER reports >= 10
), scaled AS (
    SELECT *, median(abs(value - median_value)) OVER (PARTITION BY series_name, year) AS deviation
    FROM centred
)
SELECT country_name, series_name, year, value, median_value,
       CASE WHEN deviation >= 1e-9 THEN 0.6745 * (value - median_value) / deviation END AS score
FROM scaled
WHERE abs(score) > 3.5
