WITH RECURSIVE latest AS (
    SELECT * FROM {{operators/largest_values}} WHERE y2022 IS NOT NULL
), figures AS (
    SELECT country_name AS member, y2022 AS figure, adults
    FROM latest
    JOIN countries USING (country_name)
    WHERE adults > 0
      AND series_name = (SELECT series_name FROM latest GROUP BY ALL ORDER BY count(*) DESC, series_name LIMIT 1)
), paths AS (
    SELECT country_name AS member, country_name, parent_name, [country_name] AS visited
    FROM countries
    UNION ALL
    SELECT member, parent.country_name, parent.parent_name, list_append(visited, parent.country_name)
    FROM paths
    JOIN countries AS parent ON parent.country_name = paths.parent_name
    WHERE NOT list_contains(visited, parent.country_name)
)
SELECT country_name, count(*) AS member_count, (max(len(visited)) - 1)::INTEGER AS levels_below,
       coalesce(sum(adults), 0)::BIGINT AS adults_covered, sum(figure * adults) / sum(adults) AS weighted_mean
FROM paths
LEFT JOIN figures USING (member)
GROUP BY country_name
