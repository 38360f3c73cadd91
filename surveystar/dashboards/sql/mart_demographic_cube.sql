SELECT grouping(year, age_category, gender, income_level, geography)::INTEGER AS rolled_up,
       year, age_category, gender, income_level, geography,
       count(*) AS value_count, count(DISTINCT indicator_id) AS indicator_count, avg(value) AS mean_value
FROM {{plans/publish_denormalized_mart}}
WHERE isfinite(value) AND starts_with(measurement_description, '%')
GROUP BY CUBE (year, age_category, gender, income_level, geography)
HAVING count(*) > 0
