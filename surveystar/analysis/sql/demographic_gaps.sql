WITH reports AS {{operators/long_panel}}
SELECT country_name, base_label, attribute_name,
       max(first_side - second_side) FILTER (year = 2017) AS gap_2017,
       max(first_side - second_side) FILTER (year = 2022) AS gap_2022,
       abs(gap_2017) - abs(gap_2022) > 1e-9 AS narrowed
FROM {{operators/subgroup_values}}
WHERE first_side IS NOT NULL AND second_side IS NOT NULL
GROUP BY country_name, base_label, attribute_name
