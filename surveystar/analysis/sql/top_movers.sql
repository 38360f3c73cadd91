WITH moves AS (
    SELECT *, y2022 - y2017 AS point_change, CASE WHEN y2022 > y2017 THEN 'rise' ELSE 'fall' END AS direction
    FROM {{operators/largest_percentages}}
    WHERE y2022 <> y2017
)
SELECT country_name, direction,
       (row_number() OVER (PARTITION BY country_name, direction
                           ORDER BY abs(point_change) DESC, series_name))::INTEGER AS place,
       series_name, y2017, y2022, point_change
FROM moves
QUALIFY place <= 3
