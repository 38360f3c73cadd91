SELECT indicator_name, response_type_name, year, count(*) AS fact_count, count(value) AS value_count,
       avg(value) AS mean_value, median(value) AS median_value, min(value) AS min_value, max(value) AS max_value
FROM (SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM {{plans/publish_denormalized_mart}})
GROUP BY ALL
