-- The mart of the caller's relation "staged", with all ids numbered in order from 1.
WITH labelled AS (
    SELECT series_name, year, CASE year WHEN 2017 THEN y2017 ELSE y2022 END AS value
    FROM staged, (VALUES (2017), (2022)) AS years(year)
    WHERE series_name IS NOT NULL
)
SELECT year AS time_id,
       dense_rank() OVER (ORDER BY age_category, gender NULLS FIRST, income_level NULLS FIRST,
                                   geography NULLS FIRST, employment_status NULLS FIRST,
                                   education_level NULLS FIRST) AS demographic_id,
       dense_rank() OVER (ORDER BY response_type_name) AS response_type_id,
       dense_rank() OVER (ORDER BY indicator_name) AS indicator_id,
       row_number() OVER (ORDER BY series_name, year, value NULLS FIRST) AS fact_id,
       value, measurement_description, indicator_name, response_type_name,
       age_category, gender, income_level, geography, employment_status, education_level, year
FROM {{operators/label_attributes}}
