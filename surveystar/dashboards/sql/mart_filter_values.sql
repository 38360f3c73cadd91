SELECT filter_name, filter_value, count(*) AS fact_count
FROM (SELECT * REPLACE (year::VARCHAR AS year) FROM {{plans/publish_denormalized_mart}})
UNPIVOT INCLUDE NULLS (filter_value FOR filter_name IN (
    year, indicator_name, response_type_name, measurement_description,
    age_category, gender, income_level, geography, employment_status, education_level))
GROUP BY ALL
