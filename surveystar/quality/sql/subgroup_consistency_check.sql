WITH reports AS (
    SELECT * FROM {{operators/long_panel}} WHERE contains(series_name, '(%')
), totals AS (
    SELECT country_name, series_name AS base_label, year, max(value) AS total_value FROM reports GROUP BY ALL
)
SELECT country_name, base_label, attribute_name, year, first_side, second_side, total_value
FROM {{operators/subgroup_values}}
JOIN totals USING (country_name, base_label, year)
WHERE (total_value < first_side AND total_value < second_side)
   OR (total_value > first_side AND total_value > second_side)
